"""Data quality checks on landed lines: batch counts, schema inference, parsing losses and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from survey_lake.functions.json_text import parse_json_lenient
from survey_lake.functions.times import parse_time
from survey_lake.model import (
    DOCUMENT_SCHEMA,
    SURVEY_FIELDS,
    TEXT,
    TIME,
    is_struct_array,
    prune_schema,
    struct,
)
from survey_lake.operators.flatten import parse_lines
from survey_lake.quality.json_paths import count_paths
from survey_lake.session import materialize


def count_by_batch(lines: DataFrame) -> DataFrame:
    """Count the lines, surveys and files in each batch. Lines without a parseable datalog form one batch."""
    documents = parse_lines(
        lines, prune_schema(DOCUMENT_SCHEMA, ["id", "datalog"]), keep=["file_name"]
    )
    return documents.groupBy(parse_time("datalog").alias("datalog")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("file_name").alias("n_files"),
    )


def infer_paths(lines: DataFrame) -> DataFrame:
    """Return every field path in the JSON object lines, with its inferred type (``kind``) and line count.

    Array elements append ``[]`` to the array's path. A mix of integers and fractional numbers widens to ``number``;
    any other mix widens to ``text``. Paths nested under a ``text`` path are omitted.
    """
    kinds = F.col("kinds")
    common_kind = (
        F.when(F.size(kinds) == 1, kinds[0])
        .when(kinds == F.array(F.lit("integer"), F.lit("number")), "number")
        .otherwise("text")
    )
    paths = materialize(
        count_paths(lines).select("path", common_kind.alias("kind"), "n_lines")
    )

    segments = F.split("path", r"(?=\.|\[\])")
    ancestors = F.transform(
        segments,
        lambda _, depth: F.when(
            depth > 0, F.array_join(F.slice(segments, 1, depth), "")
        ),
    )
    text_paths = paths.where("kind = 'text'").select(F.col("path").alias("above"))
    text_descendants = paths.select("path", F.explode(ancestors).alias("above")).join(
        text_paths, "above"
    )
    return paths.join(text_descendants, "path", "left_anti")


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _to_string_schema(field.dataType) for field in data_type}
        )
    return TEXT


def audit_type_losses(lines: DataFrame) -> DataFrame:
    """Count the values present and those parsed to null per file and non-string field, with the first affected line."""
    fields = [field for field in SURVEY_FIELDS if field.kind != TEXT]
    schema = prune_schema(DOCUMENT_SCHEMA, [field.path for field in fields])
    # A string field accepts any value, so parsing with an all-string schema shows what the source sent.
    parsed_df = lines.withColumns(
        {
            "sent": parse_json_lenient("line", _to_string_schema(schema)),
            "kept": parse_json_lenient("line", schema),
        }
    )

    field_stats = []
    for field in fields:
        source_col = f"sent.{field.path}"
        typed_col = f"kept.{field.path}"
        is_lost = F.isnotnull(source_col) & F.isnull(
            parse_time(typed_col) if field.kind == TIME else typed_col
        )
        field_stats.append(
            F.struct(
                F.lit(field.path).alias("field"),
                F.count(source_col).alias("n_present"),
                F.count_if(is_lost).alias("n_lost"),
                F.min(F.when(is_lost, F.col("line_id"))).alias("first_line_id"),
            )
        )
    per_file = parsed_df.groupBy("file_name").agg(F.array(*field_stats).alias("fields"))
    return per_file.select("file_name", F.inline("fields")).where("n_present > 0")


def _unknown_paths_sql(variant_expr: str, schema: DataType, path: str) -> str:
    """Build SQL that lists the paths of the non-null fields in ``variant_expr`` that are missing from ``schema``."""
    if isinstance(schema, ArrayType):
        element_sql = _unknown_paths_sql("item", schema.elementType, f"{path}[]")
        return f"flatten(transform(coalesce(try_cast({variant_expr} AS array<variant>), array()), item -> {element_sql}))"

    prefix = f"{path}." if path else ""
    known_names = ", ".join(f"'{name}'" for name in schema.names)
    unknown_fields = f"map_filter(fields, (name, field) -> name NOT IN ({known_names}) AND NOT is_variant_null(field))"
    path_exprs = [
        f"transform(map_keys({unknown_fields}), name -> '{prefix}' || name)"
    ] + [
        _unknown_paths_sql(
            f"fields['{field.name}']", field.dataType, prefix + field.name
        )
        for field in schema
        if isinstance(field.dataType, StructType) or is_struct_array(field.dataType)
    ]
    as_object = (
        f"array_compact(array(try_cast({variant_expr} AS map<string, variant>)))"
    )
    return f"flatten(transform({as_object}, fields -> concat({', '.join(path_exprs)})))"


def detect_schema_drift(lines: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Find source fields that are missing from the fixed schema, and when each was first and last seen.

    ``expected`` lists paths to exclude, such as those added during ingestion.
    """
    unknown_paths = F.array_except(
        F.expr(_unknown_paths_sql("try_parse_json(line)", DOCUMENT_SCHEMA, "")),
        F.lit(list(expected)).cast("array<string>"),
    )
    # Drop lines with generators rather than a filter, which would parse each line twice. Only lines with unknown
    # fields are then strictly validated as a single JSON object.
    paths_if_nonempty = F.filter(
        F.array(unknown_paths), lambda paths: F.size(paths) > 0
    )
    drifted_lines = lines.select(
        "file_name", "line", F.explode(paths_if_nonempty).alias("paths")
    )
    document_if_valid = F.array_compact(
        F.array(parse_json_lenient("line", struct(datalog=TEXT)))
    )
    occurrences = drifted_lines.select(
        "file_name", "paths", F.inline(document_if_valid)
    ).select(
        "file_name",
        parse_time("datalog").alias("datalog"),
        F.explode("paths").alias("path"),
    )
    return occurrences.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("datalog").alias("first_seen"),
        F.max("datalog").alias("last_seen"),
    )
