"""Quality gate: audit each landed batch and publish only the passing batches to the warehouse.

When the source renames a field or changes its type, the column silently becomes null. Such a batch would supersede
valid versions of the same surveys, so the whole batch is quarantined for manual review.
"""

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from survey_lake.functions.times import parse_time
from survey_lake.lake import Lake
from survey_lake.model import DATALOG_COLUMNS, LONG, TEXT, TIME, struct
from survey_lake.operators.flatten import flatten_lines, parse_lines
from survey_lake.operators.joins import join_on
from survey_lake.plans.merge import merge
from survey_lake.plans.publish import publish
from survey_lake.plans.rebuild import curate
from survey_lake.sources.landing import read_lines
from survey_lake.sources.store import TableStore, TableSpec
from survey_lake.sources.warehouse import Warehouse

MAX_NULL_RATE_INCREASE = Fraction(1, 4)


def open_quality_gate_store(lake: Lake) -> TableStore:
    """Open the store of the latest audit results (``batches``) and unmodified quarantined lines (``held_lines``).

    Both tables list the columns that failed the audit.
    """
    failure_fields = {"failed_columns": ArrayType(TEXT)}
    table_specs = {
        "batches": TableSpec(struct(datalog=TIME, n_rows=LONG, **failure_fields)),
        "held_lines": TableSpec(
            struct(datalog=TIME, file_name=TEXT, line=TEXT, **failure_fields)
        ),
    }
    return TableStore(lake.spark, lake.path("gate"), table_specs)


def audit_batches(
    deliveries: DataFrame,
    history: DataFrame,
    max_increase: Fraction = MAX_NULL_RATE_INCREASE,
) -> DataFrame:
    """Return each batch's ``datalog``, ``n_rows`` and ``failed_columns`` (in schema order).

    A column fails if its null rate exceeds the baseline rate in ``history`` by more than ``max_increase``. The
    baseline is 0 if ``history`` is empty. Rates are compared exactly. Rows with a null ``datalog`` form one batch.
    """
    column_names = deliveries.columns
    history_count, *non_null_counts = history.agg(
        F.count("*"), *map(F.count, column_names)
    ).first()

    def name_if_failed(name: str, non_null_count: int) -> Column:
        threshold = (
            Fraction(history_count - non_null_count, history_count or 1) + max_increase
        )
        numerator, denominator = (
            F.lit(Decimal(number)) for number in threshold.as_integer_ratio()
        )
        return F.when(
            F.count_if(F.isnull(name)) * denominator > F.count("*") * numerator, name
        )

    failed_columns = F.array_compact(
        F.array(*map(name_if_failed, column_names, non_null_counts))
    )
    return deliveries.groupBy("datalog").agg(
        F.count("*").alias("n_rows"), failed_columns.alias("failed_columns")
    )


def release(
    lake: Lake,
    warehouse: Warehouse,
    max_increase: Fraction = MAX_NULL_RATE_INCREASE,
    raw: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Merge the landed batches that pass ``audit_batches`` into the current tables, then publish those tables.

    The baseline is ``raw``, which defaults to the lake's raw zone. It is never modified, so audit results do not
    depend on batch order or earlier runs, and an interrupted run is safe to retry. Use this instead of normalize and
    curate, which accept every batch. Rerun with a higher ``max_increase`` to release a quarantined batch; a lower
    value does not roll back batches that were already released.

    Returns the audit results, which are also saved to the quality gate store (see ``open_quality_gate_store``).
    """
    raw = raw or lake.raw.read_all()
    gate_store = open_quality_gate_store(lake)
    lines = read_lines(lake.spark, lake.landing)
    landed = lake.retractions.applied_to(*flatten_lines(lines))
    audit_results = gate_store.stage(
        "batches", audit_batches(landed["surveys"], raw["surveys"], max_increase)
    )
    passed_batches = audit_results.where("size(failed_columns) = 0").select("datalog")

    timestamped_lines = parse_lines(
        lines, struct(datalog=TEXT), keep=lines.columns
    ).withColumn("datalog", parse_time("datalog"))
    quarantined_lines = join_on(
        timestamped_lines, audit_results.where("size(failed_columns) > 0"), ["datalog"]
    )
    gate_store.replace({"batches": audit_results, "held_lines": quarantined_lines})

    def filter_passed(table: str, df: DataFrame) -> DataFrame:
        return join_on(
            df, passed_batches, {DATALOG_COLUMNS[table]: "datalog"}, "left_semi"
        )

    if lake.current.head() is None:
        curate(lake, raw)
    # A raw revision may belong to a delivery that exists only in landing.
    revisions = landed["revisions"].unionByName(raw["revisions"])
    merge(
        lake.current,
        filter_passed("surveys", landed["surveys"]),
        filter_passed("revisions", revisions),
    )
    publish(lake, warehouse)
    return gate_store.read("batches")
