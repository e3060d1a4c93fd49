"""Tests for versioned tables, checked against a dict-based reference model that applies the same commits."""

import random
import shutil
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from curbside.operators.frames import local_frame
from curbside.table import (
    COMMIT_TIME,
    DELETED,
    Precedence,
    Storage,
    TableSpec,
    VersionedTable,
    changes,
    keys,
    maintenance,
    reads,
)
from curbside.table.export import PULLED_AT, Export
from curbside.table.instants import shift_instant
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows

SPEC = TableSpec("things", key=("key",), order=("ts",), partition="place")
MERGE_ON_READ_SPEC = replace(SPEC, storage=Storage.MERGE_ON_READ)
ROW_SCHEMA = "key string, place string, ts int, value int"
CHANGE_LOG_SCHEMA = f"{ROW_SCHEMA}, line int, {COMMIT_TIME} string, {DELETED} boolean"
INSTANTS = [f"2022040{day}000000000" for day in range(1, 6)]
EDGE_CASE_PARTITIONS = [
    "01",
    "1",
    "2022-04-01",
    "a/b=c",
    " x ",
    "岚汐",
    "%2F",
    "_x",
    "*",
    "~",
    "x" * 500,
    "null",
    None,
]
EDGE_CASE_PARTITIONS += ["__HIVE_DEFAULT_PARTITION__", "it's", "a:b", "a\nb"]


def things(spark, *rows):
    return local_frame(spark, rows, ROW_SCHEMA)


def values(df) -> dict:
    return {(row.key, row.place): row.value for row in df.collect()}


def generate_change_log() -> list[tuple]:
    """Return a change log with duplicate keys, ties, null timestamps, deletes of missing keys and reinserts."""
    rng = random.Random(11)
    change_log = []
    for line_no in range(150):
        instant = rng.choice(INSTANTS)
        partition = "p" if instant == INSTANTS[2] else rng.choice(["p", "岚", "", None])
        change_log.append(
            (
                rng.choice("abcdef"),
                partition,
                rng.choice([None, 1, 2]),
                line_no,
                line_no,
                instant,
                rng.random() < 0.25,
            )
        )
    return change_log


def expected_rows(
    change_log: list[tuple], precedence: Precedence, as_of: str
) -> list[tuple]:
    table = {}
    for instant in (instant for instant in INSTANTS if instant <= as_of):
        commit_rows = sorted(
            (row for row in change_log if row[5] == instant),
            key=lambda row: (row[2] or 0, row[4]),
        )
        latest_by_key = {
            (key, partition or None): (ts, value, deleted)
            for key, partition, ts, value, _, _, deleted in commit_rows
        }
        for composite_key, (ts, value, deleted) in latest_by_key.items():
            if deleted:
                table.pop(composite_key, None)
            elif (
                precedence is Precedence.COMMIT
                or composite_key not in table
                or (ts or 0) >= (table[composite_key][0] or 0)
            ):
                table[composite_key] = (ts, value, instant)
    return sort_rows((*composite_key, *state) for composite_key, state in table.items())


@pytest.mark.parametrize("precedence", Precedence)
@pytest.mark.parametrize("storage", Storage)
def test_all_reads_match_reference_model(spark, tmp_path, storage, precedence):
    change_log = generate_change_log()
    changes_df = local_frame(spark, change_log, CHANGE_LOG_SCHEMA)
    table = VersionedTable(
        spark, tmp_path, replace(SPEC, storage=storage, precedence=precedence)
    )
    table.upsert(
        changes_df.filter(col(COMMIT_TIME) == INSTANTS[0]), INSTANTS[0], ["line"]
    )
    VersionedTable(spark, tmp_path).replay(changes_df, ["line"], stop_after=3)
    table.upsert(
        changes_df.filter(col(COMMIT_TIME) == INSTANTS[4]), INSTANTS[4], ["line"]
    )
    table.replay(changes_df, ["line"])
    expected = {
        instant: expected_rows(change_log, precedence, instant) for instant in INSTANTS
    }

    assert table.timeline.instants() == INSTANTS
    assert collect_sorted_rows(table.snapshot()) == expected[INSTANTS[4]]
    assert (
        collect_sorted_rows(table.snapshot("2022-04-03 23:59:59.999"))
        == expected[INSTANTS[2]]
    )
    assert collect_sorted_rows(table.since(INSTANTS[2])) == [
        row for row in expected[INSTANTS[4]] if row[-1] > INSTANTS[2]
    ]
    expected_history = sort_rows(
        (*row, instant) for instant, rows in expected.items() for row in rows
    )
    assert (
        collect_sorted_rows(
            changes.snapshots(table, table.timeline.history(), "instant")
        )
        == expected_history
    )

    old, new = (
        {row[:2]: row[2:] for row in expected[instant]} for instant in INSTANTS[1:4:2]
    )
    changes_by_key = {
        row[:2]: (row.old, row.new)
        for row in changes.change_feed(table, *INSTANTS[1:4:2]).collect()
    }
    assert changes_by_key == {
        key: (old.get(key), new.get(key))
        for key in old | new
        if old.get(key) != new.get(key)
    }

    row_counts = Counter(row[:-1] for row in expected[INSTANTS[2]])
    for *row, _, sign in changes.signed_changes(
        table, INSTANTS[2], table.timeline.history(INSTANTS[2])
    ).collect():
        row_counts[tuple(row)] += sign
    assert row_counts == Counter(row[:-1] for row in expected[INSTANTS[4]])


@pytest.mark.parametrize("storage", Storage)
def test_commit_above_broadcast_threshold_produces_same_rows(
    spark, tmp_path, monkeypatch, storage
):
    monkeypatch.setattr(keys, "BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(reads, "CHEAP_SHUFFLE_BYTES", 0)
    monkeypatch.delattr(F, "broadcast")
    table = VersionedTable(spark, tmp_path, replace(SPEC, storage=storage))
    table.upsert(things(spark, ("a", None, 5, 1), ("b", None, 5, 2), ("c", "p", 5, 3)))
    table.upsert(things(spark, ("a", "", 1, 4), ("d", None, 1, 5)))
    table.delete(things(spark, ("c", "p", None, None)))
    assert values(table.snapshot()) == {("a", None): 4, ("b", None): 2, ("d", None): 5}


@pytest.mark.parametrize("precedence", Precedence)
def test_merge_on_read_uses_broadcast_join_for_small_deltas(
    spark, tmp_path, monkeypatch, precedence
):
    monkeypatch.setattr(reads, "CHEAP_SHUFFLE_BYTES", 0)
    table = VersionedTable(
        spark, tmp_path, replace(MERGE_ON_READ_SPEC, precedence=precedence)
    )
    table.replay(local_frame(spark, generate_change_log(), CHANGE_LOG_SCHEMA), ["line"])
    assert "LeftAnti, BuildRight" in get_executed_plan(table.snapshot())
    for instant in INSTANTS[1:]:
        assert collect_sorted_rows(table.snapshot(instant)) == expected_rows(
            generate_change_log(), precedence, instant
        )


def test_commit_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SPEC)
    first_version = table.upsert(
        things(
            spark,
            ("a", "p", 1, 1),
            ("b", "p", 1, 2),
            ("a", "q", 1, 3),
            ("a", "r", 1, 4),
        )
    )
    second_version = table.delete(
        local_frame(
            spark, [("a", "p"), ("a", "r"), (None, "q")], "key string, place string"
        )
    )
    assert second_version.differing_partitions(first_version) == {"p", "r"}
    assert second_version.folders.keys() == {"p", "q"}
    assert collect_sorted_rows(table.snapshot()) == [
        ("a", "q", 1, 3, first_version.instant),
        ("b", "p", 1, 2, first_version.instant),
    ]


def test_partition_values_round_trip_through_snapshot_and_catalog(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SPEC)
    table.upsert(
        things(spark, *(("a", partition, 1, 1) for partition in EDGE_CASE_PARTITIONS))
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS fleet")
    table.publish_as("fleet.things")
    table.upsert(
        things(
            spark, *(("a", partition, 1, 2) for partition in EDGE_CASE_PARTITIONS[::2])
        )
    )
    expected = {
        ("a", partition): 2 - index % 2
        for index, partition in enumerate(EDGE_CASE_PARTITIONS)
    }
    assert values(table.snapshot()) == expected
    assert values(spark.table("fleet.things")) == expected
    table.publish_as("fleet.things")
    assert collect_sorted_rows(spark.table("fleet.things")) == collect_sorted_rows(
        table.snapshot()
    )


def test_partitions_are_filtered_by_value(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SPEC)
    table.upsert(
        things(
            spark,
            *(
                ("a", partition, 1, 1)
                for partition in ["north/1", "north/岚", "south/岚", None]
            ),
        )
    )
    maintenance.drop_partitions(
        table, table.partitions(col("place").startswith("north/") | isnull("place"))
    )
    assert values(table.snapshot()) == {("a", "south/岚"): 1}


@pytest.mark.parametrize("storage", Storage)
def test_uncommitted_write_is_not_visible(spark, tmp_path, monkeypatch, storage):
    table = VersionedTable(spark, tmp_path, replace(SPEC, storage=storage))
    table.upsert(things(spark, ("a", "p", 1, 1)), INSTANTS[0])

    def fail_publish(*_):
        raise OSError("lost the connection")

    monkeypatch.setattr(table.timeline, "publish", fail_publish)
    with pytest.raises(OSError, match="lost"):
        table.upsert(things(spark, ("a", "p", 2, 2), ("b", "p", 2, 2)), INSTANTS[1])
    reopened_table = VersionedTable(spark, tmp_path)
    assert values(reopened_table.snapshot()) == {("a", "p"): 1}
    reopened_table.upsert(things(spark, ("a", "p", 3, 3)), INSTANTS[1])
    assert values(reopened_table.snapshot()) == {("a", "p"): 3}


def test_invalid_writes_are_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path)
    table = VersionedTable(spark, tmp_path, SPEC)
    df = things(spark, ("a", "p", 1, 1))
    initial_version = table.upsert(df, INSTANTS[1])
    with pytest.raises(ValueError, match="not after"):
        table.upsert(df, INSTANTS[1])
    with pytest.raises(ValueError, match="holds"):
        table.upsert(df.drop("value"))
    with pytest.raises(ValueError, match="is defined as"):
        VersionedTable(spark, tmp_path, MERGE_ON_READ_SPEC)
    with pytest.raises(PySparkException, match="refuses rows without key"):
        table.upsert(things(spark, (None, "p", 1, 1)))
    assert table.version() == initial_version


def test_filters_and_compaction_do_not_expose_superseded_rows(spark, tmp_path):
    table = VersionedTable(
        spark, tmp_path, replace(MERGE_ON_READ_SPEC, precedence=Precedence.EVENT)
    )
    first_version = table.upsert(
        things(spark, ("a", "p", 1, 30), ("b", "p", 1, 30), ("c", "p", 1, 1))
    )
    table.upsert(things(spark, ("a", "p", 2, 10)))
    assert (
        table.delete(things(spark, ("b", "p", None, None))).folders_of()
        > first_version.folders_of()
    )
    assert table.snapshot().filter("value = 30").isEmpty()
    rows_before = collect_sorted_rows(table.snapshot())
    assert collect_sorted_rows(maintenance.storage_report(table)) == [("p", 5, 2)]
    maintenance.compact(table)
    assert collect_sorted_rows(maintenance.storage_report(table)) == [("p", 2, 2)]
    table.upsert(things(spark, ("a", "p", 1, 30)))
    assert collect_sorted_rows(table.snapshot()) == rows_before


def test_maintenance_compacts_idle_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, MERGE_ON_READ_SPEC)
    change_log = [
        ("a", partition, 1, 1, INSTANTS[day])
        for partition, day in [("p", 0), ("p", 1), ("q", 1), ("q", 2)]
    ]
    table.replay(local_frame(spark, change_log, f"{ROW_SCHEMA}, {COMMIT_TIME} string"))
    maintenance.run_maintenance(table)
    assert {
        partition: len(folders)
        for partition, folders in table.version().folders.items()
    } == {"p": 1, "q": 2}
    assert collect_sorted_rows(table.snapshot()) == change_log[1::2]


def test_incremental_read_skips_oldest_commit_and_unchanged_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SPEC)
    table.upsert(things(spark), INSTANTS[0])
    assert collect_sorted_rows(changes.pull_recent(table)) == []
    table.upsert(things(spark, ("a", "p", 1, 1), ("a", "q", 1, 2)), INSTANTS[1])
    assert collect_sorted_rows(changes.pull_recent(table)) == []
    table.upsert(things(spark, ("b", "q", 1, 3)), INSTANTS[2])
    incremental_df = changes.pull_recent(table)
    assert values(incremental_df) == {("b", "q"): 3}
    assert all("place=q" in path for path in incremental_df.inputFiles())


def test_rolled_back_instant_can_be_reused_after_restore(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, MERGE_ON_READ_SPEC)
    for i in (0, 1):
        table.upsert(things(spark, (f"k{i}", "p", 1, i)), INSTANTS[i])
    maintenance.restore(table, INSTANTS[0])
    table.upsert(things(spark, ("again", "p", 1, 2)), INSTANTS[1])
    assert values(table.snapshot(INSTANTS[1])) == {("k0", "p"): 0, ("again", "p"): 2}
    assert table.timeline.instants() == INSTANTS[:2]


@pytest.mark.parametrize("precedence", Precedence)
def test_partial_compaction_preserves_deletes_and_old_versions(
    spark, tmp_path, monkeypatch, precedence
):
    monkeypatch.setattr(maintenance, "COMPACT_FROM_FOLDERS", 2)
    change_log = generate_change_log()
    table = VersionedTable(
        spark, tmp_path, replace(MERGE_ON_READ_SPEC, precedence=precedence)
    )
    version_before = table.replay(
        local_frame(spark, change_log, CHANGE_LOG_SCHEMA), ["line"]
    )
    table.publish_as("unmerged_things")
    assert collect_sorted_rows(
        spark.newSession().table("unmerged_things")
    ) == expected_rows(change_log, precedence, INSTANTS[-1])

    monkeypatch.setattr(
        table.files, "size", lambda folder: 1000 if INSTANTS[0] in folder else 1
    )
    maintenance.run_maintenance(table)
    for partition, folders in table.version().folders.items():
        assert folders[:-1] == version_before.folders[partition][:1]
    for instant in INSTANTS[-2:]:
        assert collect_sorted_rows(
            VersionedTable(spark, tmp_path).snapshot(instant)
        ) == expected_rows(change_log, precedence, instant)
    assert collect_sorted_rows(spark.table("unmerged_things")) == expected_rows(
        change_log, precedence, INSTANTS[-1]
    )


def test_compaction_cost_scales_almost_linearly_with_batch_count():
    def count_rewritten_rows(num_batches: int) -> int:
        folder_sizes, total = [], 0
        for _ in range(num_batches):
            folder_sizes.append(1)
            if len(folder_sizes) >= maintenance.COMPACT_FROM_FOLDERS:
                num_skipped = min(
                    maintenance.count_folders_to_skip(
                        folder_sizes, maintenance.BUSY_SHARE
                    ),
                    len(folder_sizes) - 2,
                )
                folder_sizes[num_skipped:] = [sum(folder_sizes[num_skipped:])]
                total += folder_sizes[-1]
        return total

    assert count_rewritten_rows(10_000) < 5 * 10_000
    assert count_rewritten_rows(80_000) < 2.3**3 * count_rewritten_rows(10_000)


def test_incremental_read_looks_back_fifty_commits_and_prunes_older_partitions(
    spark, tmp_path
):
    instants = [shift_instant(INSTANTS[0], i) for i in range(56)]
    change_log = [
        (instant, "old" if i < 6 else "new", 1, i, instant)
        for i, instant in enumerate(instants)
    ]
    VersionedTable(spark, tmp_path, MERGE_ON_READ_SPEC).replay(
        local_frame(spark, change_log, f"{ROW_SCHEMA}, {COMMIT_TIME} string")
    )
    table = VersionedTable(spark, tmp_path)
    assert table.timeline.instants() == instants
    assert changes.get_lookback_start(table.snapshot()) == instants[6]
    incremental_df = changes.pull_recent(table)
    assert collect_sorted_rows(incremental_df) == change_log[7:]
    assert all("place=new" in path for path in incremental_df.inputFiles())


def test_export_resumes_from_last_pull_without_duplicates(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "table", MERGE_ON_READ_SPEC)
    change_log = [
        (key, "p", 1, day, INSTANTS[day])
        for key, day in [("a", 0), ("b", 0), ("a", 1), ("a", 2), ("c", 3)]
    ]
    table.replay(local_frame(spark, change_log, f"{ROW_SCHEMA}, {COMMIT_TIME} string"))
    assert collect_sorted_rows(Export(table, tmp_path / "pulls").read()) == []
    for end_instant in (INSTANTS[0], INSTANTS[0], INSTANTS[2], INSTANTS[1], None, None):
        Export(table, tmp_path / "pulls").pull(end_instant)
    exported_rows = collect_sorted_rows(
        Export(table, tmp_path / "pulls").read().select(PULLED_AT, "key", "value")
    )
    assert exported_rows == [
        (INSTANTS[0], "a", 0),
        (INSTANTS[0], "b", 0),
        (INSTANTS[2], "a", 2),
        (INSTANTS[3], "c", 3),
    ]
