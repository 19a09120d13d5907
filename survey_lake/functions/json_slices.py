"""Expressions that operate on valid JSON strings without deserializing them.

Spark's JSON parsers all convert fractional numbers to doubles, and its variant type cannot distinguish ``100.0`` from
``100``. These expressions only separate string literals from other tokens, so numbers and escapes are kept verbatim.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from survey_lake.functions import ColumnOrName, let

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long input.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_WHITESPACE_PATTERN = rf'((?:[^"\s]++|{_STRING_PATTERN})*+)\s*+'
_UP_TO_BRACKET_PATTERN = rf'\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'
# Maps each scalar type to (pattern to skip, pattern to replace), in replacement order.
_SCALAR_PATTERNS = {
    "text": (rf'[^"]++|{_STRING_PATTERN}\s*+:', _STRING_PATTERN),
    "number": (rf'[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE])', r"[-+.\deE]++"),
    "integer": (rf'[^"\d-]++|{_STRING_PATTERN}', r"-?\d++"),
    "boolean": (rf'[^"tf]++|{_STRING_PATTERN}', "true|false"),
}


def extract_array_objects(json_col: ColumnOrName, field: str) -> Column:
    """Extract the objects in a JSON object's ``field`` array, each as a single-line JSON string.

    Only whitespace between tokens is removed. If the key is duplicated, the last array is used.
    """
    fragments = F.regexp_extract_all(
        F.regexp_replace(json_col, _UP_TO_WHITESPACE_PATTERN, "$1"),
        F.lit(_UP_TO_BRACKET_PATTERN),
        0,
    )
    return let(fragments, lambda fragments: _objects_from_fragments(fragments, field))


def _objects_from_fragments(fragments: Column, field: str) -> Column:
    def is_target_array(span: Column) -> Column:
        members = F.concat(
            F.lit("{"), F.ltrim(fragments[span["first"]], F.lit(",")), F.lit("]}")
        )
        return F.try_element_at(F.json_object_keys(members), F.lit(-1)) == field

    def span_to_json(span: Column) -> Column:
        body_fragments = F.transform(
            F.sequence(span["first"] + 1, span["last"]), lambda pos: fragments[pos]
        )
        return F.concat(F.lit("{"), F.array_join(body_fragments, ""))

    def extract_objects(array_span: Column) -> Column:
        def is_object_in_array(span: Column) -> Column:
            return span["first"].between(
                array_span["first"], array_span["last"]
            ) & fragments[span["first"]].endswith("{")

        return F.transform(
            F.filter(_spans(fragments, 2), is_object_in_array), span_to_json
        )

    return let(
        F.try_element_at(F.filter(_spans(fragments, 1), is_target_array), F.lit(-1)),
        extract_objects,
    )


def _spans(fragments: Column, depth: int) -> Column:
    """Return the ``first`` and ``last`` fragment index of each array or object at nesting level ``depth``.

    Each fragment ends in a bracket. If ``n`` of the brackets before a position are opening brackets, the rest are
    closing brackets (and vice versa), which gives the depth without a running sum. At a given depth, the n-th opening
    bracket matches the n-th closing bracket.
    """

    def is_opening(pos: Column) -> Column:
        return fragments[pos].endswith("{") | fragments[pos].endswith("[")

    positions = F.transform(fragments, lambda _, pos: pos)
    starts = F.filter(
        F.filter(positions, is_opening), lambda pos, n: 2 * n - pos == depth
    )
    ends = F.filter(
        F.filter(positions, lambda pos: ~is_opening(pos)),
        lambda pos, n: pos - 2 * n - 1 == depth,
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("first"), end.alias("last")),
    )


def shape(json_col: ColumnOrName) -> Column:
    """Replace each JSON scalar with its type name: ``text``, ``number``, ``integer`` or ``boolean``.

    An integer is a number of any size with no fraction or exponent. Nulls are left unchanged.
    """
    for type_name, (skip_pattern, scalar_pattern) in _SCALAR_PATTERNS.items():
        json_col = F.regexp_replace(
            json_col,
            rf"\G((?:{skip_pattern})*+)(?:{scalar_pattern})",
            f'$1"{type_name}"',
        )
    return json_col
