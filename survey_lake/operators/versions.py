"""Deduplicate survey deliveries by version and match revisions to the selected versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.times import parse_time
from survey_lake.model import PARENT_KEY_MAPPING, VERSION_COLUMNS, VERSION_KEY
from survey_lake.operators.joins import join_on
from survey_lake.operators.ordered import group_sum, scan_groups, sum_before


def get_precedence_columns(deliveries: DataFrame) -> list[str]:
    """Return the sort columns for a survey's deliveries: version columns, then the rest in schema order.

    The remaining columns are tie-breakers that make the result independent of input row order.
    """
    return [
        *VERSION_COLUMNS,
        *[name for name in deliveries.columns if name not in VERSION_KEY],
    ]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], greatest: bool = True
) -> DataFrame:
    """Keep the greatest (or least) row per key, compared by the ``order_by`` columns; nulls sort lowest.

    Each task keeps only one row per key before the shuffle, so hot keys do not cause skew.
    """
    direction = "DESC NULLS LAST" if greatest else "ASC NULLS FIRST"
    partition_clause = ", ".join(f"`{key}`" for key in keys)
    order_clause = ", ".join(f"`{name}` {direction}" for name in order_by)
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {partition_clause} ORDER BY {order_clause})"
    )
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def get_current_surveys(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each survey. All deliveries with a null ID are treated as one survey."""
    return deduplicate_by_key(deliveries, ["id"], get_precedence_columns(deliveries))


def get_first_versions(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each survey, ignoring deliveries with a null ID or update time."""
    valid_deliveries = deliveries.dropna(subset=["id", "rating_lastUpdate"])
    return deduplicate_by_key(
        valid_deliveries, ["id"], get_precedence_columns(deliveries), greatest=False
    )


def get_latest_version_keys(deliveries: DataFrame) -> DataFrame:
    """Return the version key of each current survey, reading only the key columns."""
    return get_current_surveys(deliveries.select(*VERSION_KEY))


def filter_revisions_by_surveys(
    revisions: DataFrame, surveys: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Semi-join revisions to the given surveys on the version key, keeping duplicates.

    A version key containing a null never matches unless ``null_safe`` is set.
    """
    return join_on(
        revisions,
        surveys.select(*VERSION_KEY),
        PARENT_KEY_MAPPING,
        "left_semi",
        null_safe,
    )


def get_current_revisions(
    revisions: DataFrame, deliveries: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return the revisions of each survey's latest version, deduplicated because every delivery resends the full log."""
    return filter_revisions_by_surveys(
        revisions, get_latest_version_keys(deliveries), null_safe
    ).distinct()


def rename_version_key(revisions: DataFrame) -> DataFrame:
    """Rename the revisions' version key columns to match the survey table."""
    return revisions.withColumnsRenamed(PARENT_KEY_MAPPING)


def count_rows_per_version(surveys: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``n_surveys`` and ``n_revisions`` for each version key in either table, counting duplicates."""
    survey_keys = surveys.select(*VERSION_KEY, F.lit(True).alias("survey"))
    revision_keys = rename_version_key(revisions).select(
        *VERSION_KEY, F.lit(False).alias("survey")
    )
    return (
        survey_keys.union(revision_keys)
        .groupBy(*VERSION_KEY)
        .agg(
            F.count_if("survey").alias("n_surveys"),
            F.count_if(~F.col("survey")).alias("n_revisions"),
        )
    )


def current_documents(documents: DataFrame, *fields: str) -> DataFrame:
    """Return the ``id`` and ``fields`` of each survey's latest nested document; ``delivery_id`` breaks ties.

    ``fields`` are SQL expressions, projected before the shuffle.
    """
    versions = (
        documents.dropna(subset=["id"])
        .withColumns(
            {
                "_updated": parse_time("rating.lastUpdate"),
                "_fetched": parse_time("datalog"),
            }
        )
        .selectExpr("id", *fields, "_updated", "_fetched", "delivery_id")
    )
    order_by = ["_updated", "_fetched", "delivery_id"]
    return deduplicate_by_key(versions, ["id"], order_by).drop(*order_by)


def rank_versions(
    deliveries: DataFrame, columns: Sequence[str], copies_per_row: int = 10_000
) -> DataFrame:
    """Rank each survey's deliveries from newest to oldest and add their count as ``n_versions``.

    The result includes ``id`` and ``columns``. Exact duplicates are counted, ranked as one row and then
    expanded to consecutive ranks, in chunks of ``copies_per_row`` distributed across tasks.
    """
    order_by = get_precedence_columns(deliveries)
    # Prune sort columns after the last requested column; they cannot affect the output.
    order_by = order_by[
        : max(len(VERSION_COLUMNS), *(order_by.index(name) + 1 for name in columns))
    ]
    duplicate_counts = deliveries.groupBy("id", *order_by).agg(
        F.count("*").alias("copies")
    )
    ranked = scan_groups(
        duplicate_counts,
        ["id"],
        [F.desc(name) for name in order_by],
        keep=["id", *columns, "copies"],
        first=sum_before("copies", start=1),
        n_versions=group_sum("copies"),
    ).withColumn("last", F.col("first") + F.col("copies") - 1)
    chunks = ranked.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(copies_per_row)))
    )
    ranks = F.sequence("first", F.least("last", F.col("first") + copies_per_row - 1))
    return chunks.repartition("id", "first").select(
        "id", *columns, F.explode(ranks).alias("version_rank"), "n_versions"
    )
