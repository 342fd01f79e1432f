"""Test operators that split skewed keys into blocks against plain Python results on synthetic data."""

import random
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, nvl
from tapeline.functions.numbers import floor_div
from tapeline.operators.blocks import hash_salt, with_balanced_blocks
from tapeline.operators.components import connected_components
from tapeline.operators.joins import as_of_join
from tapeline.operators.quantiles import exact_quantile
from tapeline.operators.sequences import (
    MIN,
    SUM,
    RunningAggregate,
    find_gaps,
    with_previous,
    with_running_aggregates,
)
from tests.compare import collect_sorted

SEQUENCE_NUMBERS = sorted(random.Random(1).sample(range(-60, 60), 50))
PARAMETRIZE_WIDTHS = pytest.mark.parametrize("width", [1, 2, 7, 1000])


def sequence_df(spark):
    return spark.createDataFrame(
        [(key, serial) for key in "ab" for serial in SEQUENCE_NUMBERS],
        "key string, serial bigint",
    )


@pytest.mark.side_by_side
@PARAMETRIZE_WIDTHS
def test_finds_previous_row_across_blocks(spark, width):
    lagged_df = with_previous(
        sequence_df(spark),
        ["key"],
        "serial",
        floor_div(col("serial"), width),
        ["serial"],
    )
    expected = [
        (key, serial, previous)
        for key in "ab"
        for previous, serial in pairwise([None, *SEQUENCE_NUMBERS])
    ]
    assert (
        collect_sorted(
            lagged_df.select("key", "serial", col("previous.serial").alias("before"))
        )
        == expected
    )


@pytest.mark.side_by_side
@PARAMETRIZE_WIDTHS
def test_running_aggregates_carry_across_blocks(spark, width):
    serial = col("serial")
    aggregates = {
        "total": RunningAggregate(SUM, serial),
        "following": RunningAggregate(MIN, serial, inclusive=False, backward=True),
    }
    expected = list(
        zip(
            SEQUENCE_NUMBERS,
            accumulate(SEQUENCE_NUMBERS),
            [*SEQUENCE_NUMBERS[1:], None],
            strict=True,
        )
    )
    result_df = with_running_aggregates(
        sequence_df(spark), ["key"], "serial", floor_div(serial, width), **aggregates
    )
    assert collect_sorted(result_df) == [
        (key, *row) for key in "ab" for row in expected
    ]


@pytest.mark.side_by_side
@PARAMETRIZE_WIDTHS
def test_finds_gaps_across_blocks(spark, width):
    gaps_df = find_gaps(
        sequence_df(spark).withColumn("time", lit(0)), ["key"], "serial", "time", width
    )
    expected = [
        (key, low + 1, high - 1)
        for key in "ab"
        for low, high in pairwise(SEQUENCE_NUMBERS)
        if high > low + 1
    ]
    assert (
        collect_sorted(gaps_df.select("key", "first_missing", "last_missing"))
        == expected
    )


def test_skewed_timestamp_is_salted_across_blocks(spark, fine_blocks):
    df = spark.range(30_000).withColumn(
        "time", expr("CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN id * id END")
    )
    blocks = with_balanced_blocks(
        df.withColumn("key", lit(0)), ["key"], "time", hash_salt("id")
    ).groupBy("block")
    block_stats = collect_sorted(
        blocks.agg(count("*"), nvl(F.min("time"), lit(-1)), nvl(F.max("time"), lit(-1)))
    )
    assert max(size for _, size, _, _ in block_stats) < 600
    assert all(earlier[3] <= later[2] for earlier, later in pairwise(block_stats))


def test_only_hot_keys_are_split_into_blocks(spark, fine_blocks):
    df = spark.range(30_000).withColumn("key", expr("IF(id % 3 = 0, -1, id % 1000)"))
    result_df = with_balanced_blocks(df, ["key"], "id", hash_salt("id"))
    assert collect_sorted(
        result_df.select(col("key") == -1, isnull("block")).distinct()
    ) == [(False, True), (True, False)]


def test_as_of_join_matches_latest_record_at_or_before_row_time(spark, fine_blocks):
    rng = random.Random(2)
    left_rows, right_rows = (
        [
            (rng.choice(keys), rng.choice([20, rng.randrange(-50, 50)]), number)
            for number in range(150)
        ]
        for keys in ("abc", "abd")
    )
    expected = [
        (
            key,
            time,
            number,
            max(
                (
                    right[1:]
                    for right in right_rows
                    if right[0] == key and right[1] <= time
                ),
                default=None,
            ),
        )
        for key, time, number in left_rows
    ]
    input_dfs = [
        spark.createDataFrame(rows, "key string, time bigint, number bigint")
        for rows in (left_rows, right_rows)
    ]
    assert sorted(as_of_join(*input_dfs, ["key"], "time", "fact").collect()) == sorted(
        expected
    )


def test_path_and_star_graphs_form_two_connected_components(spark):
    path_nodes = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(path_nodes),
        *[(150, leaf) for leaf in range(100, 130)],
        (200, 200),
        (path_nodes[1], path_nodes[0]),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 130), 150]
    ]
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("rank", [1, 40, 80, 100])
def test_quantile_is_exact_over_full_range(spark, rank):
    values = sorted([-(2**62), 2**62, *[7] * 30, *[number**9 for number in range(68)]])
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value bigint")
    assert exact_quantile(df, "value", Fraction(rank, 100)) == values[rank - 1]


def exponential_moving_average(values: list[float], span: int) -> list[float]:
    return list(
        accumulate(values, lambda ema, value: ema + (value - ema) * 2 / (span + 1))
    )
