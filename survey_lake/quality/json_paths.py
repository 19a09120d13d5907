"""List the field paths in JSON lines using only native Spark expressions.

Spark's schema inference widens types as it merges them and provides no counts. Here each line is reduced to its
*shape*, in which every scalar is replaced by its JSON type. Lines are grouped and counted by shape, and only the
distinct shapes are traversed, one level at a time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.json_slices import shape
from survey_lake.functions.json_text import is_object
from survey_lake.session import materialize

# Covers the nesting depth of a survey. Deeper levels are handled in additional passes.
_LEVELS_PER_PASS = 8


def count_paths(lines: DataFrame) -> DataFrame:
    """Return each non-null ``path`` in the JSON object lines, with its sorted types (``kinds``) and ``n_lines``."""
    shapes = (
        lines.where(is_object("line"))
        .groupBy(shape("line").alias("rest"))
        .agg(F.count("*").alias("n_lines"))
    )
    pending = shapes.withColumns(
        {"shape": F.unhex(F.sha2("rest", 256)), "path": F.lit(None).cast("string")}
    )
    pass_results = []
    while not pass_results or not pending.isEmpty():
        nodes = pending.select(
            "shape",
            "n_lines",
            F.inline(F.array(_make_node(F.col("path"), F.parse_json("rest")))),
        )
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_nodes(nodes)
        pass_results.append(
            materialize(nodes.withColumn("rest", F.to_json("value")).drop("value"))
        )
        pending = pass_results[-1].where("rest IS NOT NULL")

    typed_paths = reduce(DataFrame.union, pass_results).dropna(subset=["path", "kind"])
    per_shape = typed_paths.groupBy("shape", "n_lines", "path").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds")
    )
    kinds = F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds"))))
    return per_shape.groupBy("path").agg(
        kinds.alias("kinds"), F.sum("n_lines").alias("n_lines")
    )


def _make_node(
    path: Column, value: Column | None = None, kind: Column | None = None
) -> Column:
    """Build a node of a shape's tree. ``value`` is set until the node is expanded, and ``kind`` afterwards."""
    return F.struct(
        path.alias("path"),
        F.lit(value).cast("variant").alias("value"),
        F.lit(kind).cast("string").alias("kind"),
    )


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    """Resolve every node's ``kind`` and add the direct children of the nodes that were not yet expanded."""
    path, value, fields, items = map(F.col, ("path", "value", "fields", "items"))
    nodes = nodes.withColumns(
        {
            "fields": value.try_cast("map<string, variant>"),
            "items": value.try_cast("array<variant>"),
        }
    )
    kind = (
        F.when(fields.isNotNull(), "object")
        .when(items.isNotNull(), "array")
        .otherwise(value.cast("string"))
    )
    children = F.coalesce(
        F.transform(
            F.map_entries(fields),
            lambda entry: _make_node(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        ),
        F.transform(items, lambda item: _make_node(F.concat(path, F.lit("[]")), item)),
        F.array(),
    )
    current_node = F.array(_make_node(path, kind=F.coalesce("kind", kind)))
    return nodes.select("shape", "n_lines", F.inline(F.concat(current_node, children)))
