"""Schemas for the survey document and the two flat tables derived from it.

A *delivery* is one fetch of one survey, so survey ids are not unique. Its *version key* is the survey
id, the source's last update time, and ``datalog``, the timestamp of the batch that fetched it.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def is_struct_array(data_type: DataType) -> bool:
    """Return whether the type is an array of structs."""
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )


_MOTIVES_TYPE = ArrayType(struct(description=TEXT))
_CHANGE_TYPE = struct(new=TEXT, old=TEXT)

# The survey payload as returned by the service, plus the datalog field added during ingestion.
DOCUMENT_SCHEMA = struct(
    amount=LONG,
    customer=struct(cpf=LONG, email=TEXT, id=LONG, name=TEXT, phone=TEXT),
    datalog=TEXT,
    employee=struct(externalId=TEXT, id=LONG, name=TEXT),
    externalId=LONG,
    extras=struct(description=TEXT, mes=LONG),
    id=LONG,
    journey=TEXT,
    rating=struct(
        comment=TEXT,
        dateTime=TEXT,
        lastUpdate=TEXT,
        motives=struct(negative=_MOTIVES_TYPE, positive=_MOTIVES_TYPE),
        source=TEXT,
        value=LONG,
    ),
    reversed=FLAG,
    revisions=ArrayType(
        struct(
            callOperator=TEXT,
            dateTime=TEXT,
            history=struct(
                comment=_CHANGE_TYPE,
                commentType=_CHANGE_TYPE,
                motives=struct(negative=_MOTIVES_TYPE, positive=ArrayType(TEXT)),
                rating=_CHANGE_TYPE,
                reversed=_CHANGE_TYPE,
            ),
        )
    ),
    store=struct(externalId=LONG, id=LONG, name=TEXT),
    timestamp=TEXT,
    transactionId=LONG,
    type=TEXT,
)
# A landed document, with its line number as delivery_id.
DOCUMENT_WITH_ID_SCHEMA = StructType([*struct(delivery_id=LONG), *DOCUMENT_SCHEMA])


class FieldMapping(NamedTuple):
    """Mapping from a nested document path to a flat column.

    ``TIME`` columns are parsed from timestamp strings. ``listed`` columns format an array as ``[a, b]``.
    """

    name: str
    path: str
    kind: DataType = TEXT
    listed: bool = False


# Columns of the survey tables, in schema order.
SURVEY_FIELDS = (
    FieldMapping("id", "id", LONG),
    FieldMapping("amount", "amount", LONG),
    FieldMapping("datalog", "datalog", TIME),
    FieldMapping("externalId", "externalId", LONG),
    FieldMapping("journey", "journey"),
    FieldMapping("reversed", "reversed", FLAG),
    FieldMapping("timestamp", "timestamp", TIME),
    FieldMapping("transactionId", "transactionId", LONG),
    FieldMapping("type", "type"),
    FieldMapping("store_id", "store.id", LONG),
    FieldMapping("store_external_id", "store.externalId", LONG),
    FieldMapping("store_name", "store.name"),
    FieldMapping("customer_id", "customer.id", LONG),
    FieldMapping("customer_cpf", "customer.cpf", LONG),
    FieldMapping("customer_email", "customer.email"),
    FieldMapping("customer_name", "customer.name"),
    FieldMapping("customer_phone", "customer.phone"),
    FieldMapping("employee_id", "employee.id", LONG),
    FieldMapping("employee_external_id", "employee.externalId"),
    FieldMapping("employee_name", "employee.name"),
    FieldMapping("extras_description", "extras.description"),
    FieldMapping("extras_mes", "extras.mes", LONG),
    FieldMapping("rating_comment", "rating.comment"),
    FieldMapping("rating_dateTime", "rating.dateTime", TIME),
    FieldMapping("rating_lastUpdate", "rating.lastUpdate", TIME),
    FieldMapping("rating_source", "rating.source"),
    FieldMapping("rating_value", "rating.value", LONG),
    FieldMapping(
        "rating_motives_negative_description",
        "rating.motives.negative.description",
        listed=True,
    ),
    FieldMapping(
        "rating_motives_positive_description",
        "rating.motives.positive.description",
        listed=True,
    ),
)

# Columns of the revision tables, in schema order: the parent delivery's version key, followed by
# the fields of one revision log element.
PARENT_FIELDS = (
    FieldMapping("satisfaction_survey_id", "id", LONG),
    FieldMapping("satisfaction_survey_datalog", "datalog", TIME),
    FieldMapping("satisfaction_survey_rating_lastUpdate", "rating.lastUpdate", TIME),
)
ELEMENT_FIELDS = (
    FieldMapping("revisions_callOperator", "revisions.callOperator"),
    FieldMapping("revisions_dateTime", "revisions.dateTime"),
    FieldMapping("revisions_history_comment_new", "revisions.history.comment.new"),
    FieldMapping("revisions_history_comment_old", "revisions.history.comment.old"),
    FieldMapping(
        "revisions_history_commentType_new", "revisions.history.commentType.new"
    ),
    FieldMapping(
        "revisions_history_commentType_old", "revisions.history.commentType.old"
    ),
    FieldMapping("revisions_history_rating_new", "revisions.history.rating.new"),
    FieldMapping("revisions_history_rating_old", "revisions.history.rating.old"),
    FieldMapping("revisions_history_reversed_new", "revisions.history.reversed.new"),
    FieldMapping("revisions_history_reversed_old", "revisions.history.reversed.old"),
    FieldMapping(
        "revisions_history_motives_positive",
        "revisions.history.motives.positive",
        listed=True,
    ),
    FieldMapping(
        "revisions_history_motives_negative_description",
        "revisions.history.motives.negative.description",
        listed=True,
    ),
)
REVISION_FIELDS = PARENT_FIELDS + ELEMENT_FIELDS

SURVEYS_SCHEMA = struct(**{field.name: field.kind for field in SURVEY_FIELDS})
REVISIONS_SCHEMA = struct(**{field.name: field.kind for field in REVISION_FIELDS})

# The upgraded survey schema supports amounts with cents and transaction ids beyond 64 bits. It also
# adds two new fields and an origin column for row-level lineage.
WIDENED_TYPES = {"amount": DecimalType(38, 2), "transactionId": DecimalType(38, 0)}
WIDE_FIELDS = (
    *[
        field._replace(kind=WIDENED_TYPES.get(field.name, field.kind))
        for field in SURVEY_FIELDS
    ],
    FieldMapping("channel", "channel"),
    FieldMapping("rating_effort", "rating.effort", LONG),
)
WIDE_SURVEYS_SCHEMA = struct(
    **{field.name: field.kind for field in WIDE_FIELDS}, origin=TEXT
)

# Order by update time first, so a late-arriving stale delivery never supersedes a newer version.
VERSION_COLUMNS = ("rating_lastUpdate", "datalog")
VERSION_KEY = ("id", *VERSION_COLUMNS)
# Maps the revision tables' parent key columns to the version key columns.
PARENT_KEY_MAPPING = {f"satisfaction_survey_{name}": name for name in VERSION_KEY}
# The batch timestamp column of each table in a zone.
DATALOG_COLUMNS = {"surveys": "datalog", "revisions": "satisfaction_survey_datalog"}

# One response from the paginated API. The status is null if the request timed out.
RESPONSES_SCHEMA = struct(
    response_id=LONG,
    feed_id=LONG,
    day=DATE,
    page=INT,
    attempt=INT,
    status=INT,
    body=TEXT,
)


def prune_schema(schema: DataType, paths: Iterable[str]) -> DataType:
    """Prune ``schema`` to the given dotted ``paths``, so that a parser can skip unused fields."""
    paths = list(paths)
    if "" in paths:
        return schema
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    child_paths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        child_paths.setdefault(name, []).append(rest)
    return struct(
        **{
            name: prune_schema(schema[name].dataType, rest)
            for name, rest in child_paths.items()
        }
    )
