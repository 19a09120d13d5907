"""Tests for JSON queries that cannot be expressed in SQL, using Python's json module as the reference."""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.types import ArrayType, StructType

from survey_lake.functions.json_slices import extract_array_objects
from survey_lake.model import DOCUMENT_SCHEMA, FLAG, LONG
from survey_lake.operators.flatten import parse_lines
from survey_lake.quality import landing
from survey_lake.quality import queries as quality
from survey_lake.sources import queries as sources
from survey_lake.sources.tables import ExportedTables
from tests.awkward import RowGenerator
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    frame,
    records,
    run_sql,
)


@pytest.fixture(params=["small", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def parsed(line: str) -> dict | None:
    """Parse a line as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_landed_objects(spark, data_dir) -> dict[int, dict | None]:
    rows = records(ExportedTables(spark, data_dir).landing_lines())
    return {
        row["line_id"]: parsed(row["line"]) for row in rows if row["line"].strip(" ")
    }


def compact(value) -> str:
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\\\|\\u00(..)",
        lambda match: f"\\u00{match[1].upper()}" if match[1] else match[0],
        text,
    )


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(child)
            for name, child in value.items()
            if child is not None
        }
    return [drop_nulls(child) for child in value] if isinstance(value, list) else value


def coerce_to_type(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return (
            {f.name: coerce_to_type(value.get(f.name), f.dataType) for f in data_type}
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [coerce_to_type(child, data_type.elementType) for child in value]
            if isinstance(value, list)
            else None
        )
    if data_type == LONG:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if data_type == FLAG:
        return value if isinstance(value, bool) else None
    return value if isinstance(value, str) else compact(value)


def test_json_encoding_is_compact_and_round_trips(spark, folder):
    documents = ExportedTables(spark, folder).survey_docs()
    expected = [
        {"delivery_id": row.pop("delivery_id"), "json": compact(drop_nulls(row))}
        for row in records(documents)
    ]
    encoded_df = sources.json_encode(spark, folder)
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        parse_lines(encoded_df.withColumnRenamed("json", "line"), keep=["delivery_id"]),
        documents,
    )


def test_append_preserves_existing_lines(spark, folder):
    expected = sorted_column_values(
        ExportedTables(spark, folder).landing_lines(), "line"
    ) + sorted_column_values(sources.json_encode(spark, folder), "json")
    assert sorted_column_values(
        sources.json_append_sink(spark, folder), "line"
    ) == sorted(expected)


def test_fixed_schema_coerces_each_value_independently(spark, folder):
    expected = [
        {"line_id": line_id} | coerce_to_type(value or {}, DOCUMENT_SCHEMA)
        for line_id, value in parse_landed_objects(spark, folder).items()
    ]
    assert_same_rows(sources.json_schema_scan(spark, folder), expected)


def test_parse_lines_matches_strict_parser_on_fuzzed_input(spark):
    # Synthetic documents, intentionally corrupted.
    generator = RowGenerator(seed=7)
    rng = generator.random

    def inject_type_mismatches(value):
        if rng.random() < 0.03:
            return generator.pick(
                5, 2.5, "x", "", True, [], {}, [[1], {"id": 2}], {"id": [3]}
            )
        if isinstance(value, dict):
            return {
                name: inject_type_mismatches(child) for name, child in value.items()
            }
        return (
            [inject_type_mismatches(child) for child in value]
            if isinstance(value, list)
            else value
        )

    def corrupt_line(line: str) -> str:
        start, end = sorted(rng.randrange(len(line) + 1) for _ in range(2))
        return generator.pick(
            line,
            line,
            line[:start],
            line[start:],
            line[start:end],
            line[:start] + rng.choice('{}[],:"') + line[start:],
        )

    lines = [
        corrupt_line(compact(inject_type_mismatches(generator.document())))
        for _ in range(6000)
    ]
    lines = {n: line for n, line in enumerate(lines) if line.strip(" ")}
    df = frame(
        spark,
        [{"n": n, "line": line} for n, line in lines.items()],
        "n bigint, line string",
    )
    expected = [
        {"n": n} | coerce_to_type(parsed(line) or {}, DOCUMENT_SCHEMA)
        for n, line in lines.items()
    ]
    assert_same_rows(parse_lines(df, keep=["n"]), expected)


def test_injected_json_cannot_escape_parser_wrapper(spark):
    # Synthetic lines; all but the last three are intentionally malformed.
    sentinel = r'{"_edge":"\u0001"}'
    lines = [
        '{"id":1}],"x":[',
        '{"id":2}],"_closed":true} junk',
        '{"id":3}],"x":[{}',
        '{"id":4},{}]}',
        "{},{}",
    ]
    lines += [
        '{}],"values":[{},{"id":5}',
        f'{{"id":6}},{sentinel}]}} junk',
        f'{{}}],"values":[{sentinel},{{"id":7}}',
    ]
    lines += [
        f'{{"id":8,"amount":"x"}},{sentinel}],"x":[0',
        '{"id":9,"_edge":[1]}',
        sentinel[:-1] + ',"id":10}',
        ' {"id":11}\r',
    ]
    df = frame(spark, [{"line": line} for line in lines], "line string")
    assert sorted_column_values(parse_lines(df), "id") == [*[None] * 9, 9, 10, 11]


def extract_record_texts(body: str) -> list[str]:
    """Return each record's minified JSON text, assuming `records` is the first array in the body."""
    body = re.sub(r'("(?:[^"\\]|\\.)*")|\s+', r"\1", body)
    record_texts = []
    offset = body.index("[")
    for _ in json.loads(body)["records"]:
        start, (_, offset) = offset + 1, json.JSONDecoder().raw_decode(body, offset + 1)
        record_texts.append(body[start:offset])
    return record_texts


def test_unwrap_extracts_json_text_of_each_record(spark, folder):
    expected = []
    for response in records(
        ExportedTables(spark, folder)
        .api_pages()
        .where("status = 200")
        .drop("attempt", "status")
    ):
        body = response.pop("body") or ""
        page_records = (parsed(body) or {}).get("records")
        if isinstance(page_records, list) and all(
            isinstance(record, dict) for record in page_records
        ):
            expected += [
                response | {"position": n, "record": text}
                for n, text in enumerate(extract_record_texts(body), 1)
            ]
    assert expected
    assert_same_rows(sources.json_unwrap_records(spark, folder), expected)


def test_extract_array_objects_handles_deep_nesting_large_inputs_and_special_characters(
    spark,
):
    rng = random.Random(1)
    scalars = [
        "1e400",
        "-0.10",
        "9" * 40,
        "null",
        "true",
        '"]}"',
        r'"\\"',
        r'"\"records\":[{"',
        r'" \u005B\n é😀"',
    ]

    def generate_tokens(depth, open_bracket="{"):
        inner_tokens = []
        for _ in range(rng.randrange(4) if depth else 0):
            key = (
                [rng.choice(['"records"', *scalars[5:]]), ":"]
                if open_bracket == "{"
                else []
            )
            inner_tokens += [
                ",",
                *key,
                *rng.choice(
                    [
                        [rng.choice(scalars)],
                        generate_tokens(depth - 1, rng.choice("[{")),
                    ]
                ),
            ]
        return [open_bracket, *inner_tokens[1:], "}" if open_bracket == "{" else "]"]

    arrays = [[generate_tokens(4) for _ in range(rng.randrange(4))] for _ in range(300)]
    arrays += [
        [['{"a":[1]}']] * 50_000,
        [['{"a":' * 900, "1", "}" * 900]],
        [['{"a":"' + r"\"[ " * 200_000 + '"}']],
    ]
    rows = []
    for array in arrays:
        prefix = [
            '"records"',
            ":",
            *generate_tokens(3, rng.choice("[{")),
            ",",
            '"n"',
            ":",
            "1",
            ",",
        ][: rng.choice([0, None])]
        suffix = [",", r'"x\"records"', ":", *generate_tokens(3, "[")][
            : rng.choice([0, None])
        ]
        element_tokens = [token for element in array for token in (",", *element)][1:]
        body_tokens = [
            "{",
            *prefix,
            rng.choice(['"records"', r'"rec\u006Frds"']),
            ":",
            "[",
            *element_tokens,
            "]",
            *suffix,
            "}",
        ]
        padded_body = "".join(
            rng.choice(["", "", " ", "\r\n\t"]) + token for token in body_tokens
        )
        rows.append(
            {"body": padded_body, "expected": ["".join(element) for element in array]}
        )
    df = frame(spark, rows, "body string, expected array<string>")
    assert df.where(
        extract_array_objects("body", "records") == df["expected"]
    ).count() == len(rows)


def test_infer_paths_types_numbers_by_literal_syntax_and_handles_deep_nesting(spark):
    lines = [
        '{"whole": -7, "point": 100.0, "power": 1E2, "t1f": "1: true", "a.b": 1, "a": {"b": 2}, "x": 1, "x": false}'
    ]
    lines += [
        f'{{"whole" : {10**400}, "power": 2, "\\"": ["\\\\", null], "deep": {"[" * 20}{{"": 1}}{"]" * 20}}}'
    ] * 2
    paths_df = landing.infer_paths(
        frame(spark, [{"line": line} for line in lines], "line string")
    )
    assert {
        row["path"]: (row["kind"], row["n_lines"]) for row in records(paths_df)
    } == {
        "whole": ("integer", 3),
        "point": ("number", 1),
        "power": ("number", 3),
        "t1f": ("text", 1),
        "a": ("object", 1),
        "a.b": ("integer", 1),
        "x": ("boolean", 1),
        '"': ("array", 2),
        '"[]': ("text", 2),
        **{"deep" + "[]" * depth: ("array", 2) for depth in range(20)},
        "deep" + "[]" * 20: ("object", 2),
        "deep" + "[]" * 20 + ".": ("integer", 2),
    }


def test_inferred_paths(spark, folder):
    type_names = {
        dict: "object",
        list: "array",
        bool: "boolean",
        int: "integer",
        float: "number",
        str: "text",
    }

    def infer_expected_paths(path, occurrences):
        occurrences = [
            (line_id, value) for line_id, value in occurrences if value is not None
        ]
        json_types = {type_names[type(value)] for _, value in occurrences}
        if not json_types:
            return
        inferred_type = (
            json_types.pop()
            if len(json_types) == 1
            else "number" if json_types == {"integer", "number"} else "text"
        )
        if path:
            yield {
                "path": path[1:],
                "kind": inferred_type,
                "n_lines": len({line_id for line_id, _ in occurrences}),
            }
        if inferred_type == "array":
            yield from infer_expected_paths(
                f"{path}[]",
                [(line_id, child) for line_id, value in occurrences for child in value],
            )
        if inferred_type == "object":
            for name in {name for _, value in occurrences for name in value}:
                yield from infer_expected_paths(
                    f"{path}.{name}",
                    [(line_id, value.get(name)) for line_id, value in occurrences],
                )

    expected = list(
        infer_expected_paths("", parse_landed_objects(spark, folder).items())
    )
    assert_same_rows(quality.json_infer_scan(spark, folder), expected)


def test_schema_drift_reports_unknown_fields(spark, folder):
    def find_unknown_paths(value, data_type, path):
        if isinstance(data_type, ArrayType) and isinstance(value, list):
            for child in value:
                yield from find_unknown_paths(child, data_type.elementType, f"{path}[]")
        if isinstance(data_type, StructType) and isinstance(value, dict):
            for name, child in value.items():
                if name in data_type.names:
                    yield from find_unknown_paths(
                        child, data_type[name].dataType, f"{path}.{name}"
                    )
                elif child is not None:
                    yield f"{path}.{name}"[1:]

    line_metadata = records(
        run_sql(
            folder,
            "SELECT line_id, file_name, @time(doc, 'datalog') AS datalog FROM @landed",
        )
    )
    objects = parse_landed_objects(spark, folder)
    lines_by_path = defaultdict(list)
    for row in line_metadata:
        for path in set(
            find_unknown_paths(objects[row["line_id"]], DOCUMENT_SCHEMA, "")
        ):
            lines_by_path[path].append(row)
    expected = [
        {
            "path": path,
            "n_lines": len(lines),
            "n_files": len({line["file_name"] for line in lines}),
            "first_seen": min(
                filter(None, (line["datalog"] for line in lines)), default=None
            ),
            "last_seen": max(
                filter(None, (line["datalog"] for line in lines)), default=None
            ),
        }
        for path, lines in lines_by_path.items()
    ]
    assert expected
    assert_same_rows(quality.schema_drift(spark, folder), expected)


def test_schema_drift_ignores_malformed_lines_and_expected_fields(spark):
    # The first line is intentionally malformed.
    lines = [
        '{"late": 1} x',
        '{"_feed_id": 1, "rating.value": 2, "twice": null, "twice": 1}',
    ]
    df = frame(
        spark,
        [{"file_name": "f", "line": line} for line in lines],
        "file_name string, line string",
    )
    assert sorted_column_values(
        landing.detect_schema_drift(df, expected=["_feed_id"]), "path"
    ) == ["rating.value", "twice"]
