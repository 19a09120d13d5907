"""Erase: enforce the PII retention limit while preserving ratings.

A customer is *expired* if none of their records, in any version, has a purchase or response time at or after
the cutoff. The customer fields and all comments in their records are set to null. The same applies to rows of
the same surveys that have no customer id, since they may contain the same person's data.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.functions.times import parse_time
from survey_lake.lake import Lake
from survey_lake.model import (
    ELEMENT_FIELDS,
    DOCUMENT_WITH_ID_SCHEMA,
    REVISIONS_SCHEMA,
    SURVEY_FIELDS,
    SURVEYS_SCHEMA,
)
from survey_lake.operators.flatten import parse_lines
from survey_lake.operators.joins import join_on
from survey_lake.operators.selection import union_batches
from survey_lake.plans.rebuild import curate
from survey_lake.session import materialize
from survey_lake.sources.files import get_last_file_name
from survey_lake.sources.landing import append_lines, serialize_documents, read_lines
from survey_lake.sources.store import TableStore, TableSpec

_SURVEY_PII_FIELDS = [
    field
    for field in SURVEY_FIELDS
    if field.path.startswith(("customer.", "rating.comment"))
]
_REVISION_PII_FIELDS = [
    field
    for field in ELEMENT_FIELDS
    if field.path.startswith("revisions.history.comment.")
]
_SURVEY_ID_COLUMNS = {
    "raw_surveys": "id",
    "raw_revisions": "satisfaction_survey_id",
    "survey_docs": "id",
}


def archive(spark: SparkSession, root: str) -> TableStore:
    """Return a store for the tables that contain historical PII: both raw tables and the landed documents."""
    schemas = {
        "raw_surveys": SURVEYS_SCHEMA,
        "raw_revisions": REVISIONS_SCHEMA,
        "survey_docs": DOCUMENT_WITH_ID_SCHEMA,
    }
    return TableStore(
        spark, root, {name: TableSpec(schema) for name, schema in schemas.items()}
    )


def erase(store: TableStore, cutoff: datetime) -> None:
    """Erase the PII of expired customers from an ``archive`` store in place.

    Erasure removes the link between a survey and its customer, so all three tables must be committed atomically.
    The job is idempotent, and an interrupted run is safe to retry.
    """
    store.replace(erase_expired_pii(store.read_all(), cutoff))
    # The store retains its previous snapshot for active readers. A second write removes the PII from that too.
    store.replace(store.read_all())


def write_erased_lake(lake: Lake, target_lake: Lake, cutoff: datetime) -> None:
    """Copy the zones and cursors of ``lake`` to an empty lake without expired PII, so ``lake`` can be retired.

    Landed lines are rewritten with the fixed schema, since unknown fields may also contain PII.
    ``lake`` is not modified, so an interrupted job can be retried with another empty lake.
    """
    if get_last_file_name(target_lake.spark, target_lake.path("")):
        raise FileExistsError(f"{target_lake.path('')} is not empty")
    raw_tables = {f"raw_{name}": df for name, df in lake.raw.read_all().items()}
    erased_tables = erase_expired_pii(
        {
            **raw_tables,
            "survey_docs": parse_lines(read_lines(lake.spark, lake.landing)),
        },
        cutoff,
    )
    target_lake.raw.replace(
        {
            "surveys": erased_tables["raw_surveys"],
            "revisions": erased_tables["raw_revisions"],
        }
    )
    curate(target_lake)
    append_lines(serialize_documents(erased_tables["survey_docs"]), target_lake.landing)
    if lake.cursors.exist():
        target_lake.cursors.save(lake.cursors.read())


def erase_expired_pii(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> dict[str, DataFrame]:
    """Return the ``archive`` tables with the PII of expired customers set to null, preserving all rows and columns.

    Null and unparseable timestamps do not count as activity. Erased values are never written to intermediate tables.
    """
    surveys = tables["raw_surveys"]
    documents = tables["survey_docs"]
    document_last_seen = F.greatest(
        parse_time("timestamp"), parse_time("rating.dateTime")
    )
    activity = union_batches(
        surveys.select(
            "id",
            "customer_id",
            F.greatest("timestamp", "rating_dateTime").alias("seen"),
        ),
        documents.select(
            "id",
            F.col("customer.id").alias("customer_id"),
            document_last_seen.alias("seen"),
        ),
    ).where("customer_id IS NOT NULL")
    active_customers = materialize(
        activity.where(F.col("seen") >= F.lit(cutoff)).select("customer_id").distinct()
    )
    expired_records = join_on(
        activity.where("id IS NOT NULL"), active_customers, ["customer_id"], "left_anti"
    )
    affected_ids = materialize(expired_records.select("id").distinct())

    def with_erase_flag(
        df: DataFrame, survey_id_column: str, customer_id: Column | None
    ) -> DataFrame:
        df = join_on(
            df,
            affected_ids.withColumn("_erase", F.lit(True)),
            {survey_id_column: "id"},
            "left",
        )
        if customer_id is None:
            return df
        df = df.withColumn("_customer", customer_id)
        df = join_on(
            df,
            active_customers.withColumn("_active", F.lit(True)),
            {"_customer": "customer_id"},
            "left",
        )
        return df.withColumn(
            "_erase",
            F.when(customer_id.isNull(), F.col("_erase")).otherwise(
                F.isnull("_active")
            ),
        )

    def redact_table(
        name: str, customer_id: Column | None, replacements: Mapping[str, Column]
    ) -> DataFrame:
        updates = {
            column: F.when(F.col("_erase"), value).otherwise(F.col(column))
            for column, value in replacements.items()
        }
        return (
            with_erase_flag(tables[name], _SURVEY_ID_COLUMNS[name], customer_id)
            .withColumns(updates)
            .select(*tables[name].columns)
        )

    def redact_struct(struct_col: Column, prefix: str) -> Column:
        for field in (
            field
            for field in _SURVEY_PII_FIELDS + _REVISION_PII_FIELDS
            if field.path.startswith(f"{prefix}.")
        ):
            struct_col = struct_col.withField(
                field.path.partition(".")[2], F.lit(None).cast(field.kind)
            )
        return struct_col

    nested_replacements = {
        name: redact_struct(F.col(name), name) for name in ("customer", "rating")
    }
    nested_replacements["revisions"] = F.transform(
        "revisions", lambda revision: redact_struct(revision, "revisions")
    )
    return {
        "raw_surveys": redact_table(
            "raw_surveys",
            F.col("customer_id"),
            {f.name: F.lit(None) for f in _SURVEY_PII_FIELDS},
        ),
        "raw_revisions": redact_table(
            "raw_revisions", None, {f.name: F.lit(None) for f in _REVISION_PII_FIELDS}
        ),
        "survey_docs": redact_table(
            "survey_docs", F.col("customer.id"), nested_replacements
        ),
    }


def count_pii_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and non-null PII values per ``archive`` table and survey."""

    def count_non_null(columns: list[str]) -> Column:
        return reduce(add, [F.col(name).isNotNull().cast("int") for name in columns])

    revision_pii_count = reduce(
        add,
        [
            F.zeroifnull(F.array_size(F.array_compact(field.path)))
            for field in _REVISION_PII_FIELDS
        ],
    )
    pii_counts = {
        "raw_surveys": count_non_null([field.name for field in _SURVEY_PII_FIELDS]),
        "raw_revisions": count_non_null([field.name for field in _REVISION_PII_FIELDS]),
        "survey_docs": count_non_null([field.path for field in _SURVEY_PII_FIELDS])
        + revision_pii_count,
    }
    count_dfs = [
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.col(_SURVEY_ID_COLUMNS[name]).alias("id"),
            pii_count.alias("n"),
        )
        for name, pii_count in pii_counts.items()
    ]
    aggregations = F.count("*").alias("n_rows"), F.sum("n").alias("n_personal")
    return union_batches(*count_dfs).groupBy("table_name", "id").agg(*aggregations)
