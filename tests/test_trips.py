"""Edge-case tests for trip loading and driver totals. The malformed JSON lines are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import inline_outer

from curbside.sources.datasets import TRIP_CHANGES, TRIP_JSON_LINES
from curbside.sources.inference import infer_json_schema
from curbside.sources.text_files import read_json
from curbside.table import Storage, VersionedTable
from curbside.table.changes import signed_changes
from curbside.table.maintenance import compact, restore
from curbside.trips import loading
from curbside.trips.reading import added_column_values
from curbside.trips.totals import (
    DRIVER_TOTALS,
    compute_updated_totals,
    refresh_driver_totals,
)
from tests.samples import create_dataset_df, add_row_numbers
from tests.support import count_shuffled_rows, sql_settings, collect_sorted_rows


def json_lines(spark, *lines):
    return create_dataset_df(
        spark, TRIP_JSON_LINES, add_row_numbers({"line_text": line} for line in lines)
    )


def instant(day: int) -> str:
    return f"2022040{day}000000000"


def change(day: int, uuid: str, operation: str = "upsert", **fields) -> dict:
    return {
        "commit_time": instant(day),
        "operation": operation,
        "uuid": uuid,
        "partitionpath": "p",
    } | fields


def test_json_lines_are_typed_merged_or_quarantined(spark, tmp_path):
    rejection_reasons = {
        None: "not_an_object",
        '{"uuid": "cut': "not_an_object",
        '[{"uuid": "a"}]': "not_an_object",
        '{"uuid": ""}': "missing_key",
        '{"uuid": 7}': "missing_key",
        '{"UUID": "a"}': "missing_key",
    }
    lines_df = json_lines(
        spark,
        '{"uuid": "a", "partitionpath": "", "ts": 5, "fare": 1.5}',
        '{"fare": 20, "ts": 5, "uuid": "\\u0061", "extra": {"fare": 1}}',
        '{"uuid": "a", "partitionpath": 1, "ts": "9", "fare": 3}',
        '{"uuid": "a", "partitionpath": "01", "ts": 1.0, "fare": "4"}',
        *rejection_reasons,
    )
    table = loading.load_json(lines_df, "trips", str(tmp_path))
    snapshot_df = table.snapshot().select("uuid", "partitionpath", "ts", "fare")
    assert collect_sorted_rows(snapshot_df) == [
        ("a", None, 5, 20.0),
        ("a", "01", None, None),
    ]
    assert (
        dict(
            table.quarantine("json_lines")
            .read()
            .select("line_text", "reason")
            .collect()
        )
        == rejection_reasons
    )


def test_schema_inference_uses_all_field_values(spark):
    lines_df = json_lines(
        spark,
        '{"whole": 1, "wide": 1, "mixed": 1, "empty": null, "list": [1], "flag": true, "nest": {"a": 1}, "huge": 1}',
        '{"whole": null, "wide": 1e2, "mixed": "1", "list": [{}], "nest": {}, "huge": 99999999999999999999}',
        '{"Whole": "x"}',
        '{"whole": "cut off"',
    )
    assert {
        field: tuple(rest) for field, *rest in infer_json_schema(lines_df).collect()
    } == {
        "whole": ("bigint", 2, 1),
        "Whole": ("string", 1, 1),
        "wide": ("double", 2, 2),
        "huge": ("double", 2, 2),
        "mixed": ("string", 2, 2),
        "empty": ("string", 1, 0),
        "list": ("array", 2, 2),
        "flag": ("boolean", 1, 1),
        "nest": ("struct", 2, 2),
    }


def test_delete_first_trips_keeps_same_uuid_in_other_partitions(spark, tmp_path):
    changes = [change(1, "a", partitionpath=partition) for partition in ("q", "", "p")]
    table = VersionedTable(spark, tmp_path, loading.TRIP_TABLE)
    loading.import_live_trips(
        table,
        create_dataset_df(spark, TRIP_CHANGES, add_row_numbers(changes, "change_id")),
    )
    assert collect_sorted_rows(
        loading.delete_first_trips(spark, "trips", table.path)
    ) == [("a", None, 3, 1), ("a", "p", 3, 1)]
    assert collect_sorted_rows(
        loading.delete_first_trips(spark, "trips", table.path)
    ) == [("a", "q", 1, 0)]


def test_rejects_json_objects_with_trailing_brackets_or_values(spark):
    lines_df = json_lines(
        spark,
        '{"uuid":"a"},null] junk',
        '{"uuid":"a"},{"uuid":"b"}]',
        '{"uuid":"a"}]',
        '{"uuid":"a"},{}',
    )
    assert {row.reason for row in loading.parse_trip_lines(lines_df).collect()} == {
        "not_an_object"
    }
    assert collect_sorted_rows(infer_json_schema(lines_df)) == []


def test_schema_inference_accepts_duplicate_json_keys_and_counts_them_once(spark):
    lines_df = json_lines(spark, '{"a":1,"x":{"k":1,"k":2},"z":2}', '{"a":"one","a":2}')
    assert collect_sorted_rows(infer_json_schema(lines_df)) == [
        ("a", "bigint", 2, 2),
        ("x", "struct", 1, 1),
        ("z", "bigint", 1, 1),
    ]


@pytest.mark.parametrize("storage", Storage)
def test_new_fields_become_typed_columns_that_are_null_in_older_rows(
    spark, tmp_path, storage
):
    table = VersionedTable(
        spark, tmp_path, replace(loading.TRIP_TABLE, storage=storage)
    )
    initial_record = {
        "commit_time": "20220401000000000",
        "operation": "upsert",
        "uuid": "old",
    }
    initial_commit = loading.apply_commits(
        table, create_dataset_df(spark, TRIP_CHANGES, [initial_record])
    )
    batch_df = json_lines(
        spark,
        '{"uuid":"a","tip":2,"Fare":true,"car":{"z":1,"gone":null,"a":{"b":[1,"s"]}},"any":{"y":null,"x":"\\"s"}}',
        '{"uuid":"b","tip":2.5,"car":{"z":"one"},"any":"3","tags":["x",null],"a.b":{},"line_no":7,"never":null}',
        '{"refused":1}',
    )
    loading.load_evolving_json(table, batch_df)
    latest_commit = loading.load_evolving_json(
        table, json_lines(spark, '{"uuid":"c","tip":"none","Fare":false,"seats":4}')
    )

    table = VersionedTable(spark, tmp_path)
    added_values = added_column_values(loading.get_added_columns(latest_commit.schema))
    assert collect_sorted_rows(
        table.snapshot().select("uuid", inline_outer(added_values))
    ) == [
        ("a", "Fare", "boolean", "true"),
        ("a", "any", "string", '{"x":"\\"s"}'),
        ("a", "car", "struct", '{"a":{"b":[1,"s"]},"z":1}'),
        ("a", "tip", "double", "2.0"),
        ("b", "a.b", "struct", "{}"),
        ("b", "any", "string", "3"),
        ("b", "car", "struct", '{"z":"one"}'),
        ("b", "line_no", "bigint", "7"),
        ("b", "tags", "array", '["x",null]'),
        ("b", "tip", "double", "2.5"),
        ("c", "Fare", "boolean", "false"),
        ("c", "seats", "bigint", "4"),
        ("old", None, None, None),
    ]
    dtypes = dict(table.snapshot().dtypes)
    assert [dtypes[name] for name in ("fare", "tip", "tags", "never")] == [
        "double",
        "double",
        "array<string>",
        "string",
    ]
    assert "refused" not in dtypes
    assert "tip" not in table.snapshot(initial_commit.instant).columns


def test_small_commit_does_not_shuffle_stored_trips_or_unchanged_drivers(
    spark, tmp_path
):
    def make_upserts(commit_time: str, count: int):
        rows = [
            {
                "commit_time": commit_time,
                "operation": "upsert",
                "uuid": f"t{n}",
                "driver": f"d{n}",
            }
            for n in range(count)
        ]
        return create_dataset_df(spark, TRIP_CHANGES, rows)

    trips_table = VersionedTable(
        spark,
        tmp_path / "trips",
        replace(loading.TRIP_TABLE, storage=Storage.MERGE_ON_READ),
    )
    totals_table = VersionedTable(spark, tmp_path / "totals", DRIVER_TOTALS)
    bulk_commit = loading.apply_commits(
        trips_table, make_upserts("20220401000000000", 2_000)
    )
    refresh_driver_totals(trips_table, totals_table)
    changes_df = signed_changes(
        trips_table,
        bulk_commit.instant,
        [loading.apply_commits(trips_table, make_upserts("20220402000000000", 2))],
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(changes_df) == 4
        assert (
            count_shuffled_rows(compute_updated_totals(changes_df, totals_table)) <= 6
        )


def test_json_files_can_be_read_with_inferred_types(spark, tmp_path):
    (tmp_path / "trips.json").write_text('{"fare": 1}\n{"fare": 2.5, "uuid": "b"}')
    trips_df = read_json(spark, str(tmp_path))
    assert (trips_df.dtypes, collect_sorted_rows(trips_df)) == (
        [("fare", "double"), ("uuid", "string")],
        [(1, None), (2.5, "b")],
    )
