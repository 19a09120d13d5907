"""Filter pages with URL allow and block rules, propagating blocks across URL aliases.

Redirects and canonical links make URLs aliases of each other. Alias groups are the connected components
of those links, and a URL that matches no rule is blocked if any URL in its component is blocked.
"""

import html
import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.llm.expressions import ascii_lower
from survey_lake.llm.scratch import Scratch
from survey_lake.llm.texts import make_text_udf
from survey_lake.operators.components import connected_components
from survey_lake.operators.joins import join_on, with_group_aggregates

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts too, so that tags inside them are skipped.
_TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta)\s([^<>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and query, dropping the scheme and fragment. Null if there is no host."""
    normalized = F.concat(
        extract_host(url),
        extract_path(url),
        F.regexp_extract(url, _URL_PARTS_PATTERN, 3),
    )
    return F.when(extract_host(url) != "", normalized)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract (``source``, ``target``) URL pairs from the canonical links and meta refreshes in each page's ``html``."""

    def parse_targets(markup: pa.Array, urls: pa.Array) -> dict[str, object]:
        targets = [
            _parse_link_targets(*page)
            for page in zip(markup.to_pylist(), urls.to_pylist())
        ]
        return {"targets": pa.array(targets, pa.list_(pa.string()))}

    candidate_pages = pages.where(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    parsed_col = make_text_udf(parse_targets, "targets array<string>")(
        F.make_valid_utf8("html"), F.make_valid_utf8("url")
    )
    return candidate_pages.select("url", parsed_col.alias("found")).select(
        F.col("url").alias("source"), F.explode("found.targets").alias("target")
    )


def _parse_link_targets(markup: str, url: str) -> list[str]:
    targets = []
    for tag, raw_attrs in _TAG_PATTERN.findall(markup):
        attrs = {
            key.lower(): html.unescape("".join(value))
            for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if (
            tag.lower() == "link"
            and "canonical" in attrs.get("rel", "").lower().split()
        ):
            target = attrs.get("href")
        elif tag.lower() == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            target = (
                refresh_match := _META_REFRESH_PATTERN.match(attrs.get("content", ""))
            ) and refresh_match[1]
        else:
            continue
        try:
            targets += [urljoin(url, target.strip())] if target else []
        except ValueError:
            continue  # Skip malformed URLs.
    return targets


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``blocked_by`` alias.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``host``, ``path`` and ``verdict``; the optional
    ``redirects`` has ``source`` and ``target`` URLs. A rule matches its host and all subdomains when the rule's
    path is a prefix of the page's path. The longest matching rule wins, and allow wins ties.
    An explicitly allowed page stays allowed regardless of its aliases, but the allow does not propagate to them.
    A page with no matching rule is blocked if any alias is blocked, crawled or not, and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate rows each get
    a result. Rules with no host or an unknown verdict are ignored, and a null rule path matches every path.
    A very long page is parsed for links by a single task and is never shuffled. Empty input returns no rows.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = links.select(
        normalize_url(F.col("source")).alias("a"),
        normalize_url(F.col("target")).alias("b"),
    )
    url = F.col("url")
    page_urls = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalize_url(url).alias("address"),
    )

    with Scratch(pages.sparkSession, "aliases") as scratch:
        aliases = connected_components(links).select(
            F.col("node").alias("address"), "component"
        )
        alias_url = F.concat(F.lit("://"), "address")
        aliases = aliases.select(
            "*",
            extract_host(alias_url).alias("host"),
            extract_path(alias_url).alias("path"),
        )
        aliases = scratch.table(_with_matching_rule(scratch.table(aliases), rules))
        blocked_by = F.min(F.when(F.col("ruled") == BLOCK, F.col("address"))).alias(
            "blocked_by"
        )
        blocked = with_group_aggregates(aliases, ["component"], blocked_by).where(
            "ruled IS NULL AND blocked_by IS NOT NULL"
        )
        blocked = scratch.result(blocked.select("address", "blocked_by"))

    verdict = F.coalesce(
        "ruled", F.when(F.col("blocked_by").isNotNull(), BLOCK), F.lit(ALLOW)
    ).alias("verdict")
    joined = join_on(
        _with_matching_rule(page_urls, rules), blocked, ["address"], "left"
    )
    return joined.select("page_id", "host", "path", "rule", verdict, "blocked_by")


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` for each ``host`` and ``path``, and its verdict as ``ruled``."""
    rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("start"),
        "verdict",
    )
    depths = F.sequence(F.lit(1), F.regexp_count("host", F.lit(r"\.")) + 1)
    host_suffixes = df.select("host", "path").select(
        "*", F.explode(depths).alias("depth")
    )
    host_suffixes = host_suffixes.select(
        "host", "path", F.expr("substring_index(host, '.', -depth)").alias("domain")
    )
    rule = F.concat("domain", "start")
    verdict = F.col("verdict")
    precedence = F.struct(
        F.length(rule), verdict == ALLOW, rule.alias("rule"), verdict.alias("ruled")
    )
    best_matches = (
        host_suffixes.join(rules, "domain")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    return join_on(
        df,
        best_matches.select("host", "path", "best.rule", "best.ruled"),
        ["host", "path"],
        "left",
    )
