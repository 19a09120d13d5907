"""Parse and serialize JSON objects stored in string columns.

``from_json`` alone is not precise enough for landed data. It ignores trailing content after the first
value, recovers from some syntax errors, and drops an entire array if one element has the wrong type.
These parsers recurse through the schema, so they are built as SQL strings and take a column name
rather than a ``Column``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from survey_lake.functions import ColumnOrName
from survey_lake.model import TEXT, is_struct_array, struct

ANY_OBJECT_SCHEMA = StructType()

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_fault')"
# JSON can only encode this character with this escape sequence, so a substring check is enough to rule it out.
_SENTINEL = r"\u0001"


def parse_json_strict(column: str, schema: StructType) -> Column:
    """Parse a JSON column, returning null unless it is exactly one object whose values all match ``schema``."""
    return F.expr(_strict_parse_sql(column, schema))


def is_object(column: str) -> Column:
    """Check whether a column contains exactly one JSON object."""
    return parse_json_strict(column, ANY_OBJECT_SCHEMA).isNotNull()


def parse_json_lenient(column: str, schema: StructType) -> Column:
    """Parse a JSON column, returning null unless it is exactly one object.

    Unknown fields are ignored. A value of the wrong type becomes null without affecting other values.
    Valid input is parsed once. After a parse error, Spark's partial result is used if the syntax and
    the struct arrays are valid; only otherwise is the input reparsed one array element at a time.
    """
    arrays_schema = _prune_to_struct_arrays(schema)
    fallback_sql = f"WHEN {_strict_parse_sql(column, arrays_schema)} IS NOT NULL THEN {_unwrap_envelope_sql(schema)}"
    if arrays_schema.fields:
        fallback_sql += f" WHEN {_strict_parse_sql(column, ANY_OBJECT_SCHEMA)} IS NOT NULL THEN {_lenient_parse_sql(column, schema)}"
    return F.expr(_strict_parse_sql(column, schema, fallback_sql))


def _bind_parsed_sql(json_sql: str, schema: StructType, result_sql: str) -> str:
    """Build SQL that parses ``json_sql`` once with ``schema`` and binds it to ``parsed`` within ``result_sql``."""
    return f"transform(array(from_json({json_sql}, '{schema.simpleString()}', {_STRICT_JSON_OPTIONS})), parsed -> {result_sql})[0]"


def _strict_parse_sql(json_sql: str, schema: StructType, fallback_sql: str = "") -> str:
    """Build SQL that parses the input as an array element between two sentinels.

    Both sentinels stay in place only if the input is exactly one complete value. Input that could spoof a sentinel
    gets an extra check: appending an element must grow the array by one, which fails if the input closed the array.
    """
    envelope_schema = struct(
        values=ArrayType(StructType([*schema, *struct(_edge=TEXT)])), _fault=TEXT
    )
    sentinel_json = f'{{"_edge":"{_SENTINEL}"}}'
    envelope_sql = f"""concat(r'{{"values":[{sentinel_json},', {json_sql}, r',{sentinel_json}]}}')"""
    is_single_value_sql = f"json_array_length('[' || {json_sql} || ']') = 1 AND json_array_length('[' || {json_sql} || ',0]') = 2"
    is_valid_sql = (
        "parsed._fault IS NULL AND size(parsed.values) = 3"
        " AND get(parsed.values, 0)._edge = chr(1) AND get(parsed.values, 2)._edge = chr(1)"
        f" AND (NOT contains({json_sql}, r'{_SENTINEL}') OR {is_single_value_sql})"
    )
    return _bind_parsed_sql(
        envelope_sql,
        envelope_schema,
        f"CASE WHEN {is_valid_sql} THEN {_unwrap_envelope_sql(schema)} {fallback_sql} END",
    )


def _unwrap_envelope_sql(schema: StructType) -> str:
    """Build SQL that extracts the value between the two sentinels of the ``parsed`` envelope."""
    fields = ", ".join(f"'{name}', enclosed.`{name}`" for name in schema.names)
    return f"transform(array(get(parsed.values, 1)), enclosed -> IF(enclosed IS NULL, NULL, named_struct({fields})))[0]"


def _lenient_parse_sql(json_sql: str, schema: StructType) -> str:
    """Build SQL that parses valid JSON with struct array elements as strings, then parses each one separately."""
    return _bind_parsed_sql(
        json_sql,
        _with_string_array_elements(schema),
        _parse_elements_sql("parsed", schema),
    )


def _parse_elements_sql(value_sql: str, data_type: DataType) -> str:
    if is_struct_array(data_type):
        return f"transform({value_sql}, item -> IF(startswith(item, '{{'), {_lenient_parse_sql('item', data_type.elementType)}, NULL))"
    if isinstance(data_type, StructType) and _prune_to_struct_arrays(data_type).fields:
        fields = [
            f"'{f.name}', {_parse_elements_sql(f'{value_sql}.`{f.name}`', f.dataType)}"
            for f in data_type
        ]
        return f"IF({value_sql} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return value_sql


def _with_string_array_elements(data_type: DataType) -> DataType:
    if is_struct_array(data_type):
        return ArrayType(TEXT)
    if isinstance(data_type, StructType):
        return struct(
            **{
                field.name: _with_string_array_elements(field.dataType)
                for field in data_type
            }
        )
    return data_type


def _prune_to_struct_arrays(schema: StructType) -> StructType:
    """Prune a schema to its arrays of structs and their parent fields."""
    retained_fields = {}
    for field in schema:
        if is_struct_array(field.dataType):
            retained_fields[field.name] = field.dataType
        elif (
            isinstance(field.dataType, StructType)
            and (nested_schema := _prune_to_struct_arrays(field.dataType)).fields
        ):
            retained_fields[field.name] = nested_schema
    return struct(**retained_fields)


def encode(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a compact JSON object, omitting nulls. Timestamps are UTC with millisecond precision."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true", "timeZone": "UTC"})


def append_json_fields(record: ColumnOrName, *fields: ColumnOrName) -> Column:
    """Append fields to a compact JSON object, where they take precedence over existing fields of the same name.

    Uses string concatenation instead of parsing, so unknown fields and value types are preserved.
    """
    prefix = F.left(record, F.length(record) - 1)
    separator = F.when(prefix == "{", "").otherwise(",")
    return F.concat(prefix, separator, F.substr(encode(*fields), F.lit(2)))
