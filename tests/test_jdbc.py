"""Tests that JDBC appends are atomic and idempotent, using an in-memory Derby database in the Spark JVM."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tapeline.sinks.jdbc import JdbcTable
from tests.compare import collect_sorted


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def table(spark, url) -> JdbcTable:
    return JdbcTable(
        spark,
        {"id": "bigint"},
        {"url": url, "dbtable": "numbers", "numPartitions": "2"},
    )


@pytest.fixture
def committing_twice(monkeypatch) -> None:
    original_save = JdbcTable._save

    def save_twice(*args, **kwargs) -> None:
        for _ in range(2):
            original_save(*args, **kwargs)

    monkeypatch.setattr(JdbcTable, "_save", save_twice)


def test_batch_append_is_idempotent_and_drops_staging_table(spark, url, table):
    assert [table.append(spark.range(3), "it's first") for _ in range(2)] == [3, 0]
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
    tables_df = (
        spark.read.jdbc(url, "sys.systables")
        .filter("tabletype = 'T'")
        .select("tablename")
    )
    assert collect_sorted(tables_df) == [("NUMBERS",), ("NUMBERS_BATCHES",)]


def test_append_adds_missing_columns(spark, url, table):
    table.append(spark.range(1))
    evolved_table = JdbcTable(
        spark, {"id": "bigint", "lotSize": "double"}, {"url": url, "dbtable": "numbers"}
    )
    evolved_table.append(spark.range(1, 2).withColumn("lotSize", lit(0.5)))
    assert collect_sorted(evolved_table.read()) == [(0, None), (1, 0.5)]


def test_helper_tables_can_use_separate_schema(spark, url):
    options = {
        "url": url,
        "dbtable": "watched.numbers",
        "stagingTable": "aside.numbers",
    }
    assert (
        JdbcTable(spark, {"id": "bigint"}, options).append(spark.range(3), "first") == 3
    )
    assert collect_sorted(spark.read.jdbc(url, "aside.numbers_batches")) == [("first",)]


def test_partial_write_failure_inserts_no_rows(spark, table):
    failing_df = spark.range(8, numPartitions=2).select(
        expr("IF(id = 7, raise_error('died'), id) AS id")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="died"):
        table.append(failing_df, "first")
    assert collect_sorted(table.read()) == []
    assert not table.has_batch("first")


def test_rejected_row_rolls_back_batch(spark, url, table):
    spark.range(1).write.option("createTableColumnTypes", "id INTEGER").jdbc(
        url, "numbers"
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        table.append(spark.range(2**31 - 5, 2**31 + 1), "first")
    assert collect_sorted(table.read()) == [(0,)]
    assert not table.has_batch("first")


def make_constrained_table(spark, url: str, on_rejected, **options: str) -> JdbcTable:
    """Create a table whose ids must be unique and non-negative."""
    table = JdbcTable(
        spark,
        {"id": "bigint"},
        {"url": url, "dbtable": "numbers", **options},
        on_rejected,
    )
    with table._transaction() as execute:
        execute('CREATE TABLE numbers ("id" INTEGER PRIMARY KEY CHECK ("id" >= 0))')
    return table


def test_append_quarantines_rejected_rows_and_inserts_valid_rows(
    spark, url, committing_twice
):
    rejected_rows = []
    table = make_constrained_table(
        spark,
        url,
        lambda rejected_df: rejected_rows.extend(rejected_df.collect()),
        maxRefused="4",
        numPartitions="2",
    )
    df = spark.createDataFrame(zip([-1, *range(50), 2**31, 7, None, 50]), "id bigint")
    assert [table.append(df, "first") for _ in range(2)] == [51, 0]
    assert collect_sorted(table.read()) == list(zip(range(51)))
    expected_errors = {
        -1: "check constraint",
        2**31: "outside the range",
        7: "duplicate key",
        None: "NULL",
    }
    assert len(rejected_rows) == len(expected_errors)
    assert all(
        error_text in dict(rejected_rows)[row_id]
        for row_id, error_text in expected_errors.items()
    )


def test_exceeding_reject_limit_rolls_back_batch(spark, url):
    table = make_constrained_table(spark, url, pytest.fail, maxRefused="2")
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.append(spark.range(5, -4, -1), "first")
    assert collect_sorted(table.read()) == []
    assert not table.has_batch("first")


def test_quarantine_failure_rolls_back_batch(spark, url):
    def raise_disk_full(_) -> None:
        raise OSError("disk full")

    table = make_constrained_table(spark, url, raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        table.append(spark.range(-1, 5))
    assert collect_sorted(table.read()) == []


def test_repeated_task_commits_do_not_duplicate_rows(spark, table, committing_twice):
    repeated_values_df = spark.range(6, numPartitions=3).select(
        (col("id") * 0).alias("id")
    )
    assert table.append(repeated_values_df) == 6
    assert collect_sorted(table.read()) == [(0,)] * 6
