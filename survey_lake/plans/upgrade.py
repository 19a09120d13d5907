"""Upgrade: migrate the raw tables to a wider schema and backfill from landing the values the fixed schema drops.

The wide survey table supports decimal amounts and transaction ids beyond 64 bits, and adds two newer fields and
each row's ``origin``. It is written alongside the narrow tables, so existing jobs keep working, and
``read_raw_tables`` switches readers to both new tables atomically. Pass ``lake.wide`` to curate, publish and
vacuum to run them on the wide tables.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructType

from survey_lake.functions.json_text import parse_json_lenient
from survey_lake.functions.text import has_text
from survey_lake.lake import Lake
from survey_lake.model import (
    DATALOG_COLUMNS,
    DOCUMENT_SCHEMA,
    ELEMENT_FIELDS,
    LONG,
    PARENT_FIELDS,
    REVISION_FIELDS,
    TEXT,
    WIDE_FIELDS,
    WIDENED_TYPES,
    FieldMapping,
    prune_schema,
    struct,
)
from survey_lake.operators.flatten import flatten
from survey_lake.operators.joins import join_on
from survey_lake.sources.landing import read_lines

_AMOUNT_TYPE = WIDENED_TYPES["amount"]

_UPGRADED_DOCUMENT_SCHEMA = struct(
    **{field.name: field.dataType for field in DOCUMENT_SCHEMA}
    | {
        "channel": TEXT,
        "rating": StructType(
            [*DOCUMENT_SCHEMA["rating"].dataType, *struct(effort=LONG)]
        ),
    }
)


def read_raw_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read both raw tables: the wide ones if an upgrade has completed, otherwise the narrow ones."""
    wide_store = lake.wide.raw
    return (wide_store if wide_store.head() else lake.raw).read_all()


def upgrade(lake: Lake, disjoint: bool = False) -> None:
    """Write the wide tables from the landed lines (origin ``landing``) and the stored rows (origin ``history``).

    The raw tables are normally derived from landing, so stored batches that are still in landing are skipped to avoid
    duplicates. Set ``disjoint`` to keep every stored row when the two are known not to overlap. The result depends
    only on the narrow tables and landing, so the job is idempotent and safe to retry, and a later run picks up
    newly arrived data.
    """
    stored, wide_store = lake.raw.read_all(), lake.wide.raw
    landed = lake.retractions.applied_to(
        *parse_with_widened_schema(read_lines(lake.spark, lake.landing))
    )
    if not disjoint:
        landed_batches = wide_store.stage(
            "batches", landed["surveys"].select("datalog").distinct()
        )
        stored = {
            name: join_on(
                stored[name], landed_batches, {datalog_col: "datalog"}, "anti"
            )
            for name, datalog_col in DATALOG_COLUMNS.items()
        }
    history = stored["surveys"].withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in WIDENED_TYPES.items()}
    )
    wide_store.replace(
        {
            "surveys": history.withColumn("origin", F.lit("history")).unionByName(
                landed["surveys"].withColumn("origin", F.lit("landing")),
                allowMissingColumns=True,
            ),
            "revisions": stored["revisions"].unionByName(landed["revisions"]),
        }
    )


def parse_with_widened_schema(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines into wide survey rows and revision rows.

    Numeric fields also accept strings of digits. An amount may be any number, and is rounded from its original digits,
    half away from zero. Values that do not fit their column type become null, and a malformed line yields only nulls.
    """
    surveys = _flatten_with_coercion(_documents(lines, WIDE_FIELDS), WIDE_FIELDS)
    keyed_revisions = _flatten_with_coercion(
        _documents(lines, REVISION_FIELDS), PARENT_FIELDS, keep=["revisions"]
    )
    key_cols = [field.name for field in PARENT_FIELDS]
    return surveys, flatten(
        keyed_revisions.select(*key_cols, F.explode("revisions").alias("revisions")),
        ELEMENT_FIELDS,
        keep=key_cols,
    )


def _is_numeric(field: FieldMapping) -> bool:
    return field.kind == LONG or isinstance(field.kind, DecimalType)


def _replace_integer_types(schema: DataType, target_type: DataType) -> DataType:
    """Replace each integer type in the schema with ``target_type``. Arrays are skipped, as they contain no integers."""
    if isinstance(schema, StructType):
        return struct(
            **{
                field.name: _replace_integer_types(field.dataType, target_type)
                for field in schema
            }
        )
    return target_type if schema == LONG else schema


def _documents(lines: DataFrame, fields: Collection[FieldMapping]) -> DataFrame:
    """Parse each ``line`` with numeric fields as strings, and add a ``numbers`` struct of those that were JSON numbers."""

    def parse_fields(
        selected_fields: Iterable[FieldMapping], numeric_type: DataType
    ) -> Column:
        return parse_json_lenient(
            "line",
            _replace_integer_types(
                prune_schema(
                    _UPGRADED_DOCUMENT_SCHEMA, [field.path for field in selected_fields]
                ),
                numeric_type,
            ),
        )

    document = parse_fields(fields, TEXT)
    numbers = parse_fields(filter(_is_numeric, fields), DoubleType())
    parsed_cols = F.inline(
        F.array(F.struct(document.alias("document"), numbers.alias("numbers")))
    )
    return (
        lines.where(has_text("line"))
        .select("line", parsed_cols)
        .select("line", "numbers", "document.*")
    )


def _flatten_with_coercion(
    documents: DataFrame, fields: Iterable[FieldMapping], keep: Iterable[str] = ()
) -> DataFrame:
    """Flatten the output of ``_documents``, coercing each numeric field to its target type."""
    numeric_fields = {field.name: field for field in filter(_is_numeric, fields)}
    documents = documents.select(
        "*",
        *[
            _coerce_numeric(field).alias(f"_{name}")
            for name, field in numeric_fields.items()
        ],
    )
    return flatten(
        documents,
        [
            f._replace(path=f"_{f.name}") if f.name in numeric_fields else f
            for f in fields
        ],
        list(keep),
    )


def _coerce_numeric(field: FieldMapping) -> Column:
    """Coerce a numeric field to its target type, based on its string value and whether it was a JSON number."""
    text = F.col(field.path)
    number = F.col(f"numbers.{field.path}")
    is_integer = (
        text.rlike(r"\A[0-9]+\z") | text.rlike(r"\A-[0-9]+\z") & number.isNotNull()
    )
    integer_value = F.when(is_integer, text.try_cast(field.kind))
    if field.kind != _AMOUNT_TYPE:
        return integer_value
    # Fractional values pass through a double when read as strings, so re-parse the line to avoid losing precision.
    # The bounds prevent an extreme exponent from being expanded in full.
    exact_value = parse_json_lenient("line", struct(**{field.path: _AMOUNT_TYPE}))[
        field.path
    ]
    return integer_value.when(F.abs(number) < 0.001, F.lit(0).cast(_AMOUNT_TYPE)).when(
        F.abs(number) < 1e37, exact_value
    )
