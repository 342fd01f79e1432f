"""Tests for the Parquet sinks: atomic commits, idempotent batch writes, upserts and schema evolution."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, expr, from_json

from tapeline.functions.json_values import OTHER_FIELDS, extract_unknown_fields
from tapeline.operators.ranges import MAX_RANGES, compute_covering_ranges
from tapeline.sinks.journal import Journal
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import (
    AppendTable,
    PartitionedTable,
    RollingTable,
    SnapshotTable,
)
from tapeline.sinks.searched import SortedRunTable
from tapeline.sinks.widening import WideningTable
from tapeline.workspace import Folder, materialize, remove_scratch_tables, scratch_copy
from tests.compare import collect_sorted

COLUMNS = {"id": "bigint", "note": "string"}


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id bigint, note string")


def test_append_is_idempotent_per_batch_id(folder, notes):
    table = AppendTable(folder, COLUMNS)
    assert collect_sorted(table.read()) == []
    assert [table.append(notes((1, "a")), "first") for _ in range(2)] == [1, 0]
    assert [table.append(notes((2, "b"))) for _ in range(2)] == [1, 1]
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (2, "b")]


def test_empty_append_only_creates_table(folder, notes):
    table = AppendTable(folder, COLUMNS)
    assert [table.append(notes()) for _ in range(3)] == [0, 0, 0]
    assert len(folder.names("")) == 1
    assert dict(folder.spark.read.parquet(folder.path).drop("batch").dtypes) == COLUMNS


@pytest.mark.parametrize(
    ("kind", "write"),
    [(AppendTable, AppendTable.append), (SnapshotTable, SnapshotTable.replace)],
)
def test_failed_write_leaves_table_unchanged(spark, folder, notes, kind, write):
    table = kind(folder, COLUMNS)
    write(table, notes((1, "a")))
    failing_df = spark.range(8, numPartitions=8).withColumn(
        "note", expr("IF(id = 7, raise_error('died'), 'b')")
    )
    with pytest.raises(PySparkException, match="died"):
        write(table, failing_df, "second")
    assert collect_sorted(table.read()) == [(1, "a")]
    assert not table.has_batch("second")


def test_readers_have_snapshot_isolation(folder, notes):
    table = SnapshotTable(folder, COLUMNS)
    table.replace(notes((1, "old")))
    snapshot_df = table.read()
    table.replace(notes((1, "new")))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_rolling_table_expires_only_its_own_versions(folder, notes):
    RollingTable(folder, COLUMNS, keep=2).replace(notes((0, "earlier run")), "earlier")
    table = RollingTable(folder, COLUMNS, keep=2)
    for batch_id in "abcd":
        table.replace(notes((1, batch_id)), batch_id)
    assert [version.path.rpartition("-")[2] for version in table.versions()] == [
        "earlier",
        "c",
        "d",
    ]
    assert collect_sorted(table.read()) == [(1, "d")]


def test_partitioned_write_overwrites_only_affected_partitions(folder, notes):
    table = PartitionedTable(folder, COLUMNS, "note")
    table.replace(notes((1, "monday"), (2, "tuesday"), (3, None)))
    table.replace(notes((4, "tuesday"), (5, None)))
    assert collect_sorted(table.read()) == [(1, "monday"), (4, "tuesday"), (5, None)]
    assert collect_sorted(folder.spark.read.parquet(folder.path)) == collect_sorted(
        table.read()
    )


@pytest.mark.parametrize("sort_by", [None, "id"])
def test_out_of_order_upserts_keep_highest_version_across_compactions(
    spark, folder, notes, sort_by
):
    rng = random.Random(5)
    changes = [
        (rng.randrange(12), f"v{version}", version, rng.random() < 0.3)
        for version in range(42)
    ]
    expected = dict.fromkeys(range(6, 15), "seed") | {
        key: None if deleted else note for key, note, _, deleted in changes
    }
    rng.shuffle(changes)

    table = KeyedTable(folder, COLUMNS, ["id"], sort_by, compact_every=2)
    table.seed(notes(*[(key, "seed") for key in range(6, 15)]))
    for start in range(0, len(changes), 6):
        batch_df = spark.createDataFrame(
            changes[start : start + 6],
            "id bigint, note string, version int, gone boolean",
        )
        table.upsert(batch_df, version=array("version"), deleted=col("gone"))
    assert collect_sorted(table.read()) == sorted(
        (key, note) for key, note in expected.items() if note
    )
    assert (folder / "snapshot").count("edition=") > 2


def test_reader_sees_all_changes_during_concurrent_compaction(
    folder, notes, monkeypatch
):
    table = KeyedTable(folder, COLUMNS, ["id"])
    table.seed(notes((1, "old")))
    table.upsert(notes((1, "new")))
    original_names = Folder.names

    def list_and_compact(self, prefix: str) -> list[str]:
        listing = original_names(self, prefix)
        monkeypatch.undo()
        table.compact()
        return listing

    monkeypatch.setattr(Folder, "names", list_and_compact)
    assert collect_sorted(table.read()) == [(1, "new")]


def test_unversioned_upsert_is_last_write_wins(folder, notes):
    table = KeyedTable(folder, COLUMNS, ["id"], compact_every=2)
    for note in "zyxwv":
        assert [table.upsert(notes((1, note)), note) for _ in range(2)] == [1, 0]
        table.seed(notes((1, "too late")))
        assert collect_sorted(table.read()) == [(1, note)]


def test_ranges_cover_all_values_within_max_ranges(spark):
    values = [-(2**63), *[number**5 for number in range(1000)], 2**63 - 1]
    ranges = compute_covering_ranges(
        spark.createDataFrame([(value,) for value in [*values, None]], "id bigint"),
        "id",
        4,
    )
    assert 2 < len(ranges) <= MAX_RANGES
    assert all(any(low <= value <= high for low, high in ranges) for value in values)


def test_adjacent_values_merge_into_one_range_regardless_of_block_count(spark):
    ids_df = spark.range(200_000).union(spark.range(10**9, 10**9 + 1))
    assert compute_covering_ranges(ids_df, "id", 2) == [(0, 199_999), (10**9, 10**9)]


def test_scratch_copy_is_removed_after_use(spark, notes):
    with scratch_copy(notes((1, "a"))) as scratch_df:
        assert collect_sorted(scratch_df) == [(1, "a")]
    assert not Folder(spark, scratch_df.inputFiles()[0]).exists()


def test_scratch_table_cleanup_is_scoped_to_session(spark):
    target_session = spark.newSession()
    other_session = spark.newSession()
    files = [
        Folder(spark, materialize(session.range(1)).inputFiles()[0])
        for session in (target_session, other_session)
    ]
    remove_scratch_tables(target_session)
    assert [file.exists() for file in files] == [False, True]


def test_rejects_filesystem_without_atomic_rename(spark, notes):
    with pytest.raises(OSError, match="atomically"):
        AppendTable(Folder(spark, "s3a://example/table"), COLUMNS).append(
            notes((1, "a"))
        )


def test_journal_returns_latest_entry(folder):
    journal = Journal(folder)
    assert journal.last() is None
    for number in range(1, 20):
        journal.add({"number": number})
        assert journal.last() == Journal(folder).last() == {"number": number}


def test_sorted_run_compaction_limits_files_read(spark, folder, monkeypatch):
    monkeypatch.setattr("tapeline.sinks.searched.MERGED_AT_ONCE", 3)
    for batch_id in range(29):
        SortedRunTable(folder, {"id": "bigint"}, "id").append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
        )
    monkeypatch.setattr(Folder, "names", None)
    df = SortedRunTable(folder, {"id": "bigint"}, "id").read()
    assert len(df.inputFiles()) == 3
    assert (
        collect_sorted(df)
        == collect_sorted(spark.read.parquet(folder.path).select("id"))
        == [(row_id,) for row_id in range(29)]
    )


def test_range_read_prunes_non_overlapping_sealed_runs(folder, notes, monkeypatch):
    monkeypatch.setattr("tapeline.sinks.searched.SEALED_BYTES", 0)
    table = SortedRunTable(folder, COLUMNS, "id")
    for batch_id, ids in {
        "a": [1, 10**12],
        "b": [10**9],
        "c": [None],
        "d": [5],
    }.items():
        table.append(notes(*[(row_id, batch_id) for row_id in ids]), batch_id)
    assert collect_sorted(table.read([(10**9, 10**10)]).select("note")) == [
        ("b",),
        ("c",),
        ("d",),
    ]
    assert (table.read().count(), table.batch_count()) == (5, 4)


def test_schema_evolution_adds_columns_for_new_fields_and_type_conflicts(spark, folder):
    def append_json(*json_records: str) -> WideningTable:
        fields = from_json("text", "map<string, variant>")
        df = spark.createDataFrame(zip(json_records), "text string")
        table = WideningTable.in_folder(folder, {"id": "bigint"})
        row_id = fields["id"].cast("bigint").alias("id")
        table.append(
            df.select(
                row_id, extract_unknown_fields(fields, ["id"]).alias(OTHER_FIELDS)
            )
        )
        return table

    append_json('{"id": 1}')
    append_json(
        '{"id": 2, "fee": 1, "fee": "2", "ID": true, "a.b": [1], "rate": 1}',
        '{"id": 3, "rate": 0.5, "x": null}',
    )
    table = append_json('{"id": 4, "fee": "none", "x": 7}', '{"id": 5, "fee": 2}')
    added_columns = [
        ("ID", "boolean"),
        ("a.b", "string"),
        ("fee", "bigint"),
        ("rate", "double"),
        ("x", "string"),
    ]
    assert [(column.field, column.type) for column in table.added()] == [
        *added_columns,
        ("fee", "string"),
    ]
    assert collect_sorted(table.read()) == [
        (1, None, None, None, None, None, None),
        (2, True, "[1]", 1, 1.0, None, None),
        (3, None, None, None, 0.5, None, None),
        (4, None, None, None, None, "7", "none"),
        (5, None, None, 2, None, None, None),
    ]
