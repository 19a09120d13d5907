"""Parse JSON lines into nested documents and flatten them into the survey and revision tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from survey_lake.functions.json_text import parse_json_lenient
from survey_lake.functions.text import has_text, format_list
from survey_lake.functions.times import parse_time
from survey_lake.model import (
    DOCUMENT_SCHEMA,
    ELEMENT_FIELDS,
    PARENT_FIELDS,
    REVISION_FIELDS,
    SURVEY_FIELDS,
    TIME,
    FieldMapping,
    prune_schema,
)


def parse_lines(
    lines: DataFrame, schema: StructType = DOCUMENT_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank ``line`` into a document. Anything but a single JSON object yields all-null fields.

    Parsing runs inside a generator expression, so a downstream filter or explode cannot evaluate it twice.
    """
    document = parse_json_lenient("line", schema)
    return lines.where(has_text("line")).select(*keep, F.inline(F.array(document)))


def _field_to_column(field: FieldMapping) -> Column:
    if field.listed:
        return format_list(field.path).alias(field.name)
    if field.kind == TIME:
        return parse_time(field.path).alias(field.name)
    return F.expr(f"{field.path} AS {field.name}")


def flatten(
    documents: DataFrame, fields: Iterable[FieldMapping], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten each document into one row. Fields nested under a null parent are null."""
    return documents.select(*keep, *map(_field_to_column, fields))


def flatten_surveys(documents: DataFrame) -> DataFrame:
    """Flatten each document into one survey table row."""
    return flatten(documents, SURVEY_FIELDS)


def explode_revisions(documents: DataFrame) -> DataFrame:
    """Explode each revision log into one nested row per element, with the parent delivery's version key.

    Null and empty logs produce no rows. A null element produces a row containing only the key.
    """
    keyed = flatten(documents, PARENT_FIELDS, keep=["revisions"])
    return keyed.select(
        *[field.name for field in PARENT_FIELDS],
        F.explode("revisions").alias("revisions"),
    )


def flatten_revisions(documents: DataFrame) -> DataFrame:
    """Flatten each element of a document's revision log into one revision table row."""
    return flatten(
        explode_revisions(documents),
        ELEMENT_FIELDS,
        keep=[field.name for field in PARENT_FIELDS],
    )


def flatten_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the survey and revision rows for landed lines, parsing only the fields each table needs."""

    def parse_documents(fields: Iterable[FieldMapping]) -> DataFrame:
        return parse_lines(
            lines, prune_schema(DOCUMENT_SCHEMA, [field.path for field in fields])
        )

    return flatten_surveys(parse_documents(SURVEY_FIELDS)), flatten_revisions(
        parse_documents(REVISION_FIELDS)
    )
