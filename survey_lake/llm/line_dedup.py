"""Near-duplicate line removal using an exact set-similarity join built from native Spark expressions.

Each line is treated as a set of tokens, ordered by ascending frequency. Matching lines must share one of their
first few tokens, so only these *prefixes* are joined. Length, positional and bitmap signature filters prune most
pairs inside the join, and the remaining candidates are verified on their full token sets (see Xiao, Wang, Lin and
Yu, "Efficient similarity joins for near duplicate detection", 2008). Long lines use extended prefixes and must
share several prefix tokens (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

Exact duplicates are removed before the join. Large clusters of similar lines are also resolved in a pre-pass that
compares each line with a single predecessor; confirmed duplicates do not probe for further matches.
To handle skew, lines that share a hot prefix token are salted into blocks that are searched by different tasks.

Full token sets are never materialized, because re-tokenizing a text is cheaper than writing and reading its tokens.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.llm.jaccard import Threshold
from survey_lake.llm.scratch import Scratch, broadcast_if_small
from survey_lake.operators.ordered import top_n_per_group

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_SIGNATURE_COLUMNS = ["low_bits", "high_bits"]
# Token frequencies come from a fixed-size hash table. Collisions are safe: the join is exact for any token order.
_SLOT_BITS = 20
_LEVELS_PER_DOUBLING = 3
_LEVEL_SHIFT = 56
# Minimum keys of tokens that occur about 2 ** 7 and 2 ** 10 times, often enough to form a large cluster.
_COMMON, _CROWDED = (
    doublings * _LEVELS_PER_DOUBLING << _LEVEL_SHIFT for doublings in (7, 10)
)
# Low bits of a token key used in the join key: enough to keep collisions rare, while leaving room for a block id.
_JOIN_BITS = 40
# The signature filter is ineffective for lines with several times this many tokens.
_TOKENS_PER_EXTENSION = 48
# A line's role for a join key: probe side only, both probe and index side, or index side only.
_LOOKING, _OPEN, _SETTLED = range(3)


def deduplicate_lines(
    docs: DataFrame, similarity: float = 0.8, block_size: int = 4096
) -> DataFrame:
    """Remove lines that match an earlier line, returning ``doc_id``, ``text``, ``n_lines`` and ``n_removed`` per row.

    Lines are split on line feeds. Tokens are lowercased and split on spaces, tabs and carriage returns. Two lines
    match if the Jaccard similarity of their token sets is at least ``similarity``. The filters use 64-bit token
    hashes, but a line is only removed after comparing its actual tokens or its SHA-256 digest. Lines are ordered by
    ``doc_id`` and then by line number, and a removed line can still cause later lines to be removed.
    A task compares a line with at most about ``block_size`` others per token; this does not affect the result.

    Lines without tokens are kept. A null text stays null and has zero lines. Rows with a null id are excluded from
    matching and pass through unchanged. Duplicate rows count as one document, and each receives its result. If
    different texts share an id, each line number is kept in all of them or in none. A very long text is processed
    by a single task and needs tens of times its size in memory. Empty input produces an empty result.
    """
    deduplicated = _remove_matched_lines(
        docs.select("doc_id", "text"), Threshold.of(similarity), block_size
    )
    return deduplicated.select("row.*", "n_lines", "n_removed")


def remove_similar_lines(
    docs: DataFrame, similarity: float = 0.8, block_size: int = 4096
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all input rows and columns."""
    return _remove_matched_lines(docs, Threshold.of(similarity), block_size).select(
        "row.*"
    )


def _remove_matched_lines(
    docs: DataFrame, threshold: Threshold, block_size: int
) -> DataFrame:
    """Return each input row as a ``row`` struct with duplicate lines removed, plus ``n_lines`` and ``n_removed``."""
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n"))).toDF(
        *_LINE_KEY, "line"
    )
    with Scratch(docs.sparkSession, "lines") as scratch:
        unique_lines = scratch.table(
            _build_line_signatures(
                lines, scratch.table(_compute_log_frequencies(lines)), threshold
            )
        )
        signatures = unique_lines.where("size > 0")
        hot_keys = broadcast_if_small(
            scratch.table(_count_hot_key_blocks(signatures, block_size))
        )

        prepass_matches = _verify_candidates(
            scratch, texts, _find_predecessor_pairs(signatures, threshold), threshold
        )
        signatures = signatures.join(
            broadcast_if_small(prepass_matches).withColumn("settled", F.lit(True)),
            _LINE_KEY,
            "left",
        )
        prefix_matches = _verify_candidates(
            scratch,
            texts,
            _find_prefix_pairs(
                _build_postings(signatures, hot_keys, threshold), threshold
            ),
            threshold,
        )

        retained = _collect_line_numbers(unique_lines).join(
            _collect_line_numbers(prepass_matches.union(prefix_matches), "going"),
            "doc_id",
            "left",
        )
        line_numbers = F.sort_array(
            F.coalesce(F.array_except("numbers", "going"), "numbers")
        ).alias("numbers")
        retained = scratch.result(retained.select("doc_id", line_numbers)).hint(
            "shuffle_hash"
        )

    rows = docs.select(F.struct("*").alias("row")).join(
        retained, F.col("row.doc_id") == F.col("doc_id"), "left"
    )
    text = F.col("row.text")
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    rows = rows.select(
        "row", "numbers", _evaluate_once(F.zeroifnull(n_lines)).alias("n_lines")
    )
    # Most texts have no lines to remove, so skip splitting them.
    is_unchanged = F.isnull("row.doc_id") | F.get(
        "numbers", F.col("n_lines") - 1
    ).eqNullSafe(F.col("n_lines") - 1)
    rows = rows.withColumn(
        "lines", _evaluate_once(F.when(~is_unchanged, F.split(text, "\n")))
    )
    retained_lines = F.coalesce(
        F.array_compact(
            F.transform("numbers", lambda line_no: F.get("lines", line_no))
        ),
        F.array(),
    )
    rows = rows.select(
        "row",
        "n_lines",
        _evaluate_once(F.when(F.isnotnull("lines"), retained_lines)).alias("kept"),
    )
    return rows.select(
        F.col("row")
        .withField("text", F.coalesce(F.array_join("kept", "\n"), text))
        .alias("row"),
        F.col("n_lines").cast("long"),
        F.zeroifnull(F.col("n_lines") - F.array_size("kept"))
        .cast("long")
        .alias("n_removed"),
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that Spark neither inlines it at each use nor pushes filters past it."""
    return F.explode(F.array(value))


def _collect_line_numbers(places: DataFrame, name: str = "numbers") -> DataFrame:
    """Collect the distinct line numbers of each ``doc_id`` into an array column."""
    return places.groupBy("doc_id").agg(F.collect_set("line_no").alias(name))


def _split_line(line: str) -> Column:
    """Tokenize a line, keeping duplicate and empty tokens. A regex split would be several times slower."""
    text = F.col(line)
    normalized = F.replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    # Checking for a character first is much cheaper than a replace that finds nothing.
    return F.split(
        F.lower(
            F.when(text.contains("\t") | text.contains("\r"), normalized).otherwise(
                text
            )
        ),
        " ",
    )


def _distinct_tokens(line: str) -> Column:
    return F.array_except(_split_line(line), F.array(F.lit("")))


def _hash(token: Column) -> Column:
    return F.xxhash64(token)


def _token_bucket(token: Column) -> Column:
    return F.shiftrightunsigned(token, 64 - _SLOT_BITS)


def _prefix_extension(size: Column, threshold: Threshold) -> Column:
    """Return how many tokens extend a long line's minimal prefix. The required prefix overlap grows by as many."""
    return F.call_function(
        "div", threshold.least_overlap(size), F.lit(_TOKENS_PER_EXTENSION)
    ).cast("int")


def _compute_log_frequencies(lines: DataFrame) -> DataFrame:
    """Return one row with an array of log token frequencies per hash bucket, stored as bytes to fit in CPU cache."""
    tokens = lines.select(F.explode(_split_line("line")).alias("token"))
    counts = tokens.groupBy(_token_bucket(_hash(F.col("token"))).alias("id")).count()
    log_freq = F.least(
        F.floor(F.log2(F.coalesce("count", F.lit(1))) * _LEVELS_PER_DOUBLING),
        F.lit(127),
    )
    buckets = lines.sparkSession.range(1 << _SLOT_BITS).join(counts, "id", "left")
    sorted_entries = F.sort_array(F.collect_list(F.shiftleft("id", 8) + log_freq))
    return buckets.agg(
        F.transform(
            sorted_entries, lambda entry: entry.bitwiseAND(0xFF).cast("byte")
        ).alias("levels")
    )


def _build_line_signatures(
    lines: DataFrame, log_frequencies: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compute the token set size, prefix and 128-bit signature for the first occurrence of each distinct line.

    Blank lines are not deduplicated: every occurrence is returned.
    """

    # Spark interprets higher-order functions once per token, so use lookup tables instead of arithmetic.
    def build_sort_key(token: Column) -> Column:
        # Non-nullable keys let Spark use its primitive array sort.
        log_freq = F.shiftleft(
            F.coalesce(F.col("levels")[_token_bucket(token)].cast("long"), F.lit(0)),
            _LEVEL_SHIFT,
        )
        return log_freq.bitwiseOR(F.shiftrightunsigned(token, 64 - _LEVEL_SHIFT))

    def build_signature(hashes_col: str) -> Column:
        masks = ", ".join(f"shiftleft(1L, {bit % 64})" for bit in range(128))
        return F.expr(
            f"aggregate({hashes_col}, 0L, (bits, token) -> bits ^ array({masks})[shiftrightunsigned(token, 57)])"
        )

    hashes = F.array_remove(
        F.array_distinct(F.transform(_split_line("line"), _hash)), _hash(F.lit(""))
    )
    # A 0 sentinel splits the sorted hashes between the two signature words, so each hash is visited only once.
    with_sentinel = lines.withColumn(
        "marked", F.sort_array(F.concat(hashes, F.array(F.lit(0).cast("long"))))
    )
    with_sentinel = with_sentinel.withColumn(
        "mark", F.array_position("marked", 0).cast("int")
    )
    halves = (
        "slice(marked, 1, mark - 1) AS low",
        "slice(marked, mark + 1, size(marked)) AS high",
    )
    hashed = with_sentinel.selectExpr(*_LINE_KEY, "line", *halves).withColumn(
        "hashes", _evaluate_once(F.concat("low", "high"))
    )
    size = F.size("hashes")
    keys = F.sort_array(F.transform("hashes", build_sort_key))
    dedup_key = F.when(size > 0, F.col("line")).otherwise(F.concat_ws("\n", *_LINE_KEY))
    # Reference the "levels" column exactly once here, or Spark will copy the array into every row.
    signatures = hashed.withColumn("levels", log_frequencies.scalar()).select(
        F.unhex(F.sha2(dedup_key, 256)).alias("digest"),
        *_LINE_KEY,
        size.alias("size"),
        *[
            build_signature(half).alias(name)
            for half, name in zip(("low", "high"), _SIGNATURE_COLUMNS)
        ],
        F.slice(
            keys,
            1,
            size
            - threshold.least_overlap(size)
            + 1
            + _prefix_extension(size, threshold),
        ).alias("prefix"),
    )
    return top_n_per_group(signatures, ["digest"], _LINE_KEY, 1).drop("digest", "rank")


def _hamming_distance(line: str, other: str) -> Column:
    return F.expr(
        " + ".join(
            f"bit_count({line}.{word} ^ {other}.{word})" for word in _SIGNATURE_COLUMNS
        )
    )


def _passes_signature_filter(line: str, other: str, threshold: Threshold) -> Column:
    """Check whether the upper bound on overlap implied by two lines' signatures meets the threshold."""
    sizes = F.col(f"{line}.size"), F.col(f"{other}.size")
    return threshold.reached(
        threshold.most_shared(_hamming_distance(line, other), *sizes), *sizes
    )


def _find_predecessor_pairs(signatures: DataFrame, threshold: Threshold) -> DataFrame:
    """Pair each line with its most similar predecessor in the posting lists of its most frequent prefix tokens."""
    line = F.struct(*_LINE_KEY, "size", *_SIGNATURE_COLUMNS).alias("line")
    postings = signatures.select(
        line, F.posexplode(F.reverse("prefix")).alias("from_end", "key")
    )
    frequent = postings.where(
        F.col("key") >= F.when(F.col("from_end") == 0, _COMMON).otherwise(_CROWDED)
    ).drop("from_end")
    # Salt each posting list into groups of at most a few hundred lines, grouped differently for each token.
    approx_freq = F.pow(
        F.lit(2), F.shiftright("key", _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING
    )
    frequent = frequent.withColumn(
        "strand", F.pmod(F.xxhash64("key", "line"), F.ceil(approx_freq / 256))
    )
    salted_window = Window.partitionBy("key", "strand").orderBy(
        "line.doc_id", "line.line_no"
    )
    best_candidate = F.min(
        F.struct(
            _hamming_distance("line", "earlier"), "earlier.doc_id", "earlier.line_no"
        )
    )
    return (
        frequent.withColumn("earlier", F.lag("line").over(salted_window))
        .where(_passes_signature_filter("line", "earlier", threshold))
        .groupBy("line.doc_id", "line.line_no")
        .agg(best_candidate.alias("best"))
        .select(*_LINE_KEY, "best.doc_id", "best.line_no")
        .toDF(*_LINE_KEY, *_EARLIER_LINE_KEY)
    )


def _count_hot_key_blocks(signatures: DataFrame, block_size: int) -> DataFrame:
    """Return each ``key`` that occurs in more than ``block_size`` prefixes, with the ``n_blocks`` to split it into.

    The join cost of a key is quadratic in its row count, so a hot key overloads a task long before
    adaptive query execution would detect a skewed partition.
    """
    min_key = math.floor(math.log2(block_size) * _LEVELS_PER_DOUBLING) << _LEVEL_SHIFT
    counts = (
        signatures.select(F.explode("prefix").alias("key"))
        .where(F.col("key") >= min_key)
        .groupBy("key")
        .count()
    )
    n_blocks = F.ceil(F.col("count") / block_size).alias("n_blocks")
    return counts.select("key", n_blocks).where("n_blocks > 1")


def _build_postings(
    signatures: DataFrame, hot_keys: DataFrame, threshold: Threshold
) -> DataFrame:
    """Build one posting per line, prefix token and block that the line takes part in.

    ``key`` packs the token and block id, ``reach`` is the largest token set size the line can match at this
    prefix position, and ``role`` determines which sides of the join the posting is on.
    """
    exploded = signatures.select(
        "*", F.posexplode("prefix").alias("position", "key")
    ).join(hot_keys, "key", "left")
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    index_block = F.when(
        n_blocks > 1, F.pmod(F.xxhash64(*_LINE_KEY), n_blocks)
    ).otherwise(0)
    replicated = exploded.select(
        "*",
        F.explode_outer(
            F.when(F.isnull("settled"), F.sequence(F.lit(0), F.col("n_blocks") - 1))
        ).alias("block"),
    )
    block = F.coalesce("block", index_block)
    size = F.col("size")
    max_match_size = threshold.reach(
        size - F.col("position") + _prefix_extension(size, threshold), size
    )
    # Of two unresolved lines, the smaller is on the index side. Its match is at least as large, so a shorter
    # prefix is enough for indexing.
    role = (
        F.when(F.col("settled"), _SETTLED)
        .when((max_match_size >= size) & (block == index_block), _OPEN)
        .otherwise(_LOOKING)
    )
    join_key = (
        F.col("key")
        .bitwiseAND((1 << _JOIN_BITS) - 1)
        .bitwiseOR(F.shiftleft(block, _JOIN_BITS))
    )
    return replicated.select(
        join_key.alias("key"),
        *_LINE_KEY,
        "size",
        *_SIGNATURE_COLUMNS,
        max_match_size.alias("reach"),
        role.alias("role"),
    )


def _find_prefix_pairs(postings: DataFrame, threshold: Threshold) -> DataFrame:
    """Return candidate pairs that share enough keys, pass the filters, and whose later line is not yet removed."""
    # Filter by role only after the shuffle, so both sides of the self-join reuse the same exchange.
    postings = postings.repartition("key").withColumn(
        "role", _evaluate_once(F.col("role"))
    )
    probes = postings.where(F.col("role") != _SETTLED).alias("a")
    index = postings.where(F.col("role") != _LOOKING).alias("b")

    a_size, b_size = F.col("a.size"), F.col("b.size")
    b_is_earlier = F.expr(
        "b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no"
    )
    b_is_smaller = (b_size < a_size) | (b_size == a_size) & b_is_earlier
    # The "reach" comparison combines the positional and length filters. It runs first because it needs no
    # arithmetic, whose overflow checks would dominate the join cost.
    passes_filters = (
        (b_size <= F.col("a.reach"))
        & (a_size <= F.col("b.reach"))
        & F.when(F.col("b.role") == _SETTLED, b_is_earlier).otherwise(b_is_smaller)
        & _passes_signature_filter("a", "b", threshold)
    )
    a, b = (F.struct(f"{side}.doc_id", f"{side}.line_no") for side in "ab")
    pairs = probes.join(
        index.hint("merge"), (F.col("a.key") == F.col("b.key")) & passes_filters
    )
    extension = _prefix_extension(F.least(a_size, b_size), threshold).alias("extension")
    ordered = pairs.select(
        F.greatest(a, b).alias("later"), F.least(a, b).alias("earlier"), extension
    )
    key_matches = ordered.select("later.*", "earlier.*", "extension").toDF(
        *_LINE_KEY, *_EARLIER_LINE_KEY, "extension"
    )
    return (
        key_matches.groupBy(*key_matches.columns)
        .count()
        .where("count > extension")
        .select(*_LINE_KEY, *_EARLIER_LINE_KEY)
    )


def _verify_candidates(
    scratch: Scratch, texts: DataFrame, pairs: DataFrame, threshold: Threshold
) -> DataFrame:
    """Verify candidate pairs on their full token sets and return the keys of lines that match an earlier line."""
    # Filter after materializing; otherwise Spark would build these structs for every pair the join evaluates.
    pairs = scratch.table(pairs).where(
        F.struct(*_LINE_KEY) != F.struct(*_EARLIER_LINE_KEY)
    )
    line_numbers = broadcast_if_small(
        scratch.table(
            _collect_line_numbers(
                pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
            )
        )
    )
    split_texts = texts.join(line_numbers, "doc_id").select(
        "doc_id", "numbers", _evaluate_once(F.split("text", "\n")).alias("lines")
    )
    numbered_lines = F.transform(
        "numbers", lambda line_no: F.struct(line_no, F.get("lines", line_no))
    )
    candidate_lines = scratch.table(
        split_texts.select("doc_id", F.inline(numbered_lines)).toDF(*_LINE_KEY, "line")
    )

    line_pairs = pairs.join(candidate_lines, _LINE_KEY).join(
        candidate_lines.toDF(*_EARLIER_LINE_KEY, "earlier"), _EARLIER_LINE_KEY
    )
    line_pairs = line_pairs.select(
        *_LINE_KEY,
        _distinct_tokens("line").alias("one"),
        _distinct_tokens("earlier").alias("other"),
    )
    is_match = threshold.reached(
        F.size(F.array_intersect("one", "other")), F.size("one"), F.size("other")
    )
    return scratch.table(
        line_pairs.groupBy(*_LINE_KEY)
        .agg(F.bool_or(is_match).alias("goes"))
        .where("goes")
        .drop("goes")
    )
