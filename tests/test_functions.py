"""Tests for column functions on synthetic dirty data, including deliberately malformed JSON."""

import math
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, transform, year

from tapeline.functions.epochs import (
    HALF_HOUR,
    from_epoch,
    from_micros,
    period_start,
    to_micros,
)
from tapeline.functions.json_values import (
    mark_quoted_strings,
    parse_json_strict,
    parse_array_lenient,
    parse_unquoted_integer,
)
from tapeline.functions.numbers import (
    floor_div,
    is_positive,
    number_from_text,
    plain_decimal,
)


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, data_type: str, values) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply_to_values


def test_number_from_text_parses_decimal_strings(evaluate):
    expected = {
        "1.50": 1.5,
        " 2 ": 2.0,
        "-.5": -0.5,
        "+3.": 3.0,
        "1e2": 100.0,
        "0": 0.0,
    }
    assert evaluate(number_from_text, "string", expected) == list(expected.values())


def test_number_from_text_returns_null_for_invalid_input(evaluate):
    texts = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "1,204.5",
        "5d",
        "2f",
        "0x1p3",
        "1e999",
        "1 2",
        "١",
    ]
    texts += [".", "-", "e5", "1e", "1.2.3", "--1", "1-2"]
    assert evaluate(number_from_text, "string", texts) == [None] * len(texts)


def test_is_positive_requires_finite_value_above_zero(evaluate):
    values = [1e-300, 0.0, -1.0, math.inf, math.nan]
    assert evaluate(is_positive, "double", values) == [True, False, False, False, False]


def test_plain_decimal_avoids_scientific_notation(evaluate):
    assert evaluate(plain_decimal, "double", [1.2e-5, 7.0, 12345678.9]) == [
        "0.000012",
        "7.0",
        "12345678.9",
    ]


def test_floor_div_and_period_start_round_down_exactly(evaluate):
    values = [-HALF_HOUR - 1, -HALF_HOUR, -1, 0, HALF_HOUR - 1, HALF_HOUR, 2**63 - 1]
    quotients = [value // HALF_HOUR for value in values]
    assert (
        evaluate(lambda value: floor_div(value, HALF_HOUR), "bigint", values)
        == quotients
    )
    starts = evaluate(lambda value: period_start(value, HALF_HOUR), "bigint", values)
    assert starts == [quotient * HALF_HOUR for quotient in quotients]


def test_epoch_microseconds_round_trip(evaluate):
    values = [None, -1, 0, 1_741_996_800_000_001]
    assert (
        evaluate(lambda value: to_micros(from_micros(value)), "bigint", values)
        == values
    )


def test_from_epoch_does_not_infer_time_unit(evaluate):
    values = [1_741_996_800_000, 2**63 - 1]
    assert evaluate(lambda value: from_epoch(value, "ms"), "bigint", values) == [
        datetime(2025, 3, 15),
        None,
    ]
    assert evaluate(
        lambda value: year(from_epoch(value, "us")), "bigint", values[:1]
    ) == [1970]
    with pytest.raises(ValueError, match="time unit"):
        from_epoch("value", "s")


def test_parse_json_strict_requires_single_well_formed_value(evaluate):
    invalid_json = [
        b"",
        b"null",
        b'{"a":1',
        b'{"a":1} x',
        b'{"a":1}{}',
        b'{"a":1},{}',
        b"{'a':1}",
        b'{"a":1,"b":"\xff"}',
    ]
    invalid_json += [
        b'{"a":1,}',
        b'{"a":1,"b":NaN}',
        b'[{"a":1}]',
        b'{"a":1},null]} junk',
        b'{"a":"x"},null]} junk',
    ]
    parsed = evaluate(
        lambda value: parse_json_strict(value.cast("string"), "struct<a bigint>"),
        "binary",
        invalid_json,
    )
    assert parsed == [None] * len(invalid_json)


def test_type_mismatch_nulls_only_affected_field(evaluate):
    texts = [
        f'{{"a":{invalid_value},"b":2}}'
        for invalid_value in ('"1"', "1.0", "[1]", '{"b":9}', "true", str(2**63))
    ]
    parsed = evaluate(
        lambda value: parse_json_strict(value, "struct<a bigint, b bigint>"),
        "string",
        texts,
    )
    assert parsed == [Row(a=None, b=2)] * len(texts)


def test_parse_array_lenient_keeps_elements_matching_schema(evaluate):
    texts = ['[["a"], 5, {"b":1}, "[1]", null, [2]]', '{"not":"an array"}']
    parsed = evaluate(
        lambda value: parse_array_lenient(value, "array<string>"), "string", texts
    )
    assert parsed == [[["a"], None, None, None, None, ["2"]], None]


def test_parse_unquoted_integer_accepts_only_integer_literals(evaluate):
    def parse_integers(value):
        return transform(
            parse_json_strict(mark_quoted_strings(value), "array<string>"),
            lambda item: parse_unquoted_integer(item),
        )

    assert evaluate(parse_integers, "string", ['[7, "7", 7.0, 7e0, "a\\"b", -7]']) == [
        [7, None, None, None, None, -7]
    ]
