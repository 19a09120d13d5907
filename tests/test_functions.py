"""Unit tests for column expressions, using hand-picked inputs."""

import json
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from survey_lake.functions import json_text, ratings, text, times
from survey_lake.model import LONG, TEXT, struct
from tests.compare import frame, records, parse_utc


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, dtype="string"):
        df = frame(
            spark,
            [{"n": n, "value": value} for n, value in enumerate(values)],
            f"n int, value {dtype}",
        )
        results = records(
            df.select("n", expression("value").alias("result")).orderBy("n")
        )
        return dict(zip(values, (row["result"] for row in results)))

    return evaluate_expression


def test_parse_time_defaults_to_utc_without_offset(evaluate):
    expected = {
        "2024-03-10 02:30:00": parse_utc("2024-03-10 02:30:00"),
        " 2024-01-01T10:00:00.1234567Z ": parse_utc("2024-01-01 10:00:00.123456"),
        "2024-01-01T09:00:00-03:00": parse_utc("2024-01-01 12:00:00"),
        "2024-01-01 10:30": parse_utc("2024-01-01 10:30:00"),
        "2024-02-29": parse_utc("2024-02-29 00:00:00"),
    }
    assert evaluate(times.parse_time, list(expected)) == expected


def test_parse_time_returns_null_for_invalid_input(evaluate):
    values = [
        None,
        "",
        "now",
        "epoch",
        "10:00:00",
        "01/02/2024",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2023-02-29",
    ]
    values += [
        "2024-01-01 25:00:00",
        "2024-01-01 10:00:00 UTC",
        "2024-01-01\n",
        "2024-01-01T10:00:00+25:00",
    ]
    assert set(evaluate(times.parse_time, values).values()) == {None}


def test_business_date_rolls_over_at_3am_utc(evaluate):
    expected = {
        parse_utc("2024-01-20 02:59:59.999999"): date(2024, 1, 19),
        parse_utc("2024-01-20 03:00:00"): date(2024, 1, 20),
    }
    assert evaluate(times.business_date, list(expected), "timestamp") == expected


def test_utc_date_handles_pre_epoch_and_far_future_timestamps(evaluate):
    expected = {
        parse_utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        parse_utc("9000-01-01 23:59:59.999999"): date(9000, 1, 1),
    }
    assert evaluate(times.utc_date, list(expected), "timestamp") == expected


def test_terms_match_unicode_nfd_reference(spark):
    characters = [
        chr(code)
        for code in range(0x20, 0x3000)
        if unicodedata.category(chr(code)) != "Cn"
    ]
    df = frame(
        spark,
        [{"value": f"aa{character}zz"} for character in characters],
        "value string",
    )

    def expected_terms(value: str) -> list[str]:
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", value)
            if not unicodedata.category(c).startswith("M")
        ]
        word = "".join(base_chars).lower()
        return [word] if word.isascii() and word.isalpha() else []

    rows = records(df.select("value", text.terms("value").alias("terms")))
    # The JVM cannot recognize combining marks that are newer than its Unicode tables.
    supported_rows = [
        row
        for row in rows
        if unicodedata.ucd_3_2_0.category(row["value"][2])
        == unicodedata.category(row["value"][2])
    ]
    assert [
        row for row in supported_rows if row["terms"] != expected_terms(row["value"])
    ] == []


def test_normalizes_contact_details(evaluate):
    # The email addresses, phone numbers and tax IDs are synthetic.
    assert evaluate(text.email_address, [" A@Example.com ", "none"]) == {
        " A@Example.com ": "a@example.com",
        "none": None,
    }
    assert evaluate(text.phone_digits, ["(00) 12-3", "000", "n/d"]) == {
        "(00) 12-3": "00123",
        "000": None,
        "n/d": None,
    }
    assert evaluate(text.tax_id_text, [12, 0, 10**11], "bigint") == {
        12: "00000000012",
        0: None,
        10**11: None,
    }


def test_out_of_range_and_malformed_ratings_return_null(evaluate):
    expected = {
        -1: None,
        0: "detractor",
        6: "detractor",
        7: "passive",
        8: "passive",
        9: "promoter",
        11: None,
    }
    assert evaluate(ratings.rating_class, list(expected), "bigint") == expected
    assert evaluate(ratings.rating_from_text, ["10", "07", "7\n", ""]) == {
        "10": 10,
        "07": None,
        "7\n": None,
        "": None,
    }


def test_is_object_requires_exactly_one_valid_json_object(evaluate):
    # These inputs are intentionally malformed.
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]},"b":2}',
        "[{}]",
        "null",
        "7",
        "",
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":{"b":1,}}',
        '{"a":"\t"}',
        '{"a":"\\q"}',
        None,
    ]
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]} ',
        '{"_fault": "x", "_closed": 1}',
        '{"a":1,"a":2}',
    ]
    assert evaluate(json_text.is_object, invalid + valid) == dict.fromkeys(
        invalid, False
    ) | dict.fromkeys(valid, True)


def test_type_mismatch_does_not_affect_other_json_fields(evaluate):
    schema = struct(n=LONG, items=ArrayType(struct(t=TEXT)), last=LONG)
    expected = {
        '{"n": 100.0, "last": 1}': {"n": None, "items": None, "last": 1},
        '{"n": "7", "items": {"t": "a"}, "last": 1}': {
            "n": None,
            "items": None,
            "last": 1,
        },
        '{"n": 9223372036854775808, "last": 9223372036854775807}': {
            "n": None,
            "items": None,
            "last": 2**63 - 1,
        },
        '{"items": [5, {"t": 7}, null, [1], {"t": {"a": true}}], "last": 1}': {
            "n": None,
            "items": [None, {"t": "7"}, None, None, {"t": '{"a":true}'}],
            "last": 1,
        },
    }
    assert (
        evaluate(
            lambda value: json_text.parse_json_lenient(value, schema), list(expected)
        )
        == expected
    )


def test_append_json_fields_preserves_original_text(evaluate):
    timestamp_col = F.lit(parse_utc("2024-01-02 06:00:00.123999")).alias("datalog")
    actual = evaluate(
        lambda value: json_text.append_json_fields(value, timestamp_col),
        ["{}", '{"a":100.0,"b":"😀"}', '{"datalog":1}'],
    )
    assert (
        actual['{"a":100.0,"b":"😀"}']
        == '{"a":100.0,"b":"😀","datalog":"2024-01-02T06:00:00.123Z"}'
    )
    assert (
        json.loads(actual["{}"])
        == json.loads(actual['{"datalog":1}'])
        == {"datalog": "2024-01-02T06:00:00.123Z"}
    )
