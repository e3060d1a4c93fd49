"""Edge-case tests for ride loading and reports. The malformed CSV lines are synthetic."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from curbside.operators.frames import local_frame
from curbside.rides import demand, loading, reports
from curbside.rides.quality import summarise_columns
from curbside.rides.repair import NUMBERED_RIDE_TABLE, repair_report, repair_rides
from curbside.rides.shaping import (
    deduplicate_rides,
    parse_ride_lines,
    add_partition_and_timestamp,
)
from curbside.rides.sql_reports import run_sql_reports
from curbside.sources.datasets import RIDE_CSV_LINES, RIDE_ORDERS
from curbside.sources.inference import infer_csv_types
from curbside.sources.text_files import CRLF, read_csv, read_lines, unpack_archive
from curbside.streaming.runner import StreamSettings, await_stream
from curbside.table import COMMIT_TIME, VersionedTable
from tests.samples import (
    RIDE_HEADER,
    create_dataset_df,
    add_row_numbers,
    make_ride,
    make_ride_csv_line,
)
from tests.support import sql_settings, collect_sorted_rows


def create_ride_orders_df(spark, *rides):
    return create_dataset_df(spark, RIDE_ORDERS, add_row_numbers(rides))


def create_ride_facts_df(spark, column: str, values):
    return reports.build_ride_facts(
        create_ride_orders_df(
            spark, *(make_ride(1, **{column: value}) for value in values)
        )
    )


def csv_lines(spark, *lines, file_name: str = "rides.csv"):
    return create_dataset_df(
        spark,
        RIDE_CSV_LINES,
        add_row_numbers({"file_name": file_name, "line_text": line} for line in lines),
    )


def write_csv(path, *lines, ending: str = "\n") -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(ending.join([RIDE_HEADER, *lines, ""]).encode())


def test_partition_paths_are_unpadded_and_skip_null_parts(spark):
    orders_df = create_ride_orders_df(
        spark,
        make_ride(1),
        make_ride(2, month=None),
        make_ride(3, year=None, month=None, day=None),
    )
    assert [
        row.partitionpath for row in add_partition_and_timestamp(orders_df).collect()
    ] == ["2022-4-5", "2022-5", None]
    assert (
        add_partition_and_timestamp(orders_df, pad=True).first().partitionpath
        == "2022-04-05"
    )


def test_add_partition_and_timestamp_supports_inferred_schema(spark, tmp_path):
    write_csv(
        tmp_path / "rides.csv",
        make_ride_csv_line(1, month="04", departure_time="1970-01-01 00:01:00"),
    )
    assert collect_sorted_rows(
        add_partition_and_timestamp(read_csv(spark, str(tmp_path))).select(
            "partitionpath", "ts"
        )
    ) == [("2022-4-5", 60)]


def test_values_between_buckets_are_not_counted(spark):
    fees = [0, 15, 15.5, 16, 30, 30.5, 31, 50, 50.5, 51, 100, 100.01, None, -1]
    assert collect_sorted_rows(
        reports.price_report(create_ride_facts_df(spark, "pre_total_fee", fees))
    ) == [(2, 2, 2, 2, 1)]
    distances_m = [
        10000,
        10000.5,
        10001,
        20000,
        30000,
        30001,
        50000,
        50000.5,
        50001,
        50001.5,
    ]
    assert collect_sorted_rows(
        reports.distance_report(
            create_ride_facts_df(spark, "start_dest_distance", distances_m)
        )
    ) == [(1, 2, 1, 2, 1)]


def test_empty_input_returns_null_bucket_counts_and_no_groups(spark):
    empty_df = reports.build_ride_facts(create_ride_orders_df(spark))
    assert collect_sorted_rows(reports.price_report(empty_df)) == [(None,) * 5]
    assert collect_sorted_rows(reports.product_report(empty_df)) == []


def test_dataframe_and_sql_traffic_reports_use_different_labels(spark):
    rides_df = create_ride_orders_df(
        spark, *(make_ride(1, traffic_type=code) for code in [None, 3, 7, 8, 302])
    )
    rides_df.createOrReplaceTempView("some_rides")
    dataframe_rows = collect_sorted_rows(
        reports.traffic_report(reports.build_ride_facts(rides_df))
    )
    sql_rows = collect_sorted_rows(run_sql_reports(spark, "some_rides")["traffic"])
    assert [label for _, label, _ in dataframe_rows] == [
        None,
        "企业送机套餐",
        "未知",
        "未知",
        "跨城拼车",
    ]
    assert [label for _, label, _ in sql_rows] == [
        "未知",
        "企业接机套餐",
        "未知",
        "未知",
        "未知",
    ]


@pytest.mark.parametrize(
    ("report", "column", "known", "unknown"),
    [
        (reports.product_report, "product_id", 1, 0),
        (reports.timeliness_report, "type", 1, 2),
        (
            reports.weekday_report,
            "departure_time",
            "2022-04-03 00:00:00",
            "2022-02-30 00:00:00",
        ),
    ],
)
def test_unknown_values_raise_in_strict_mode_and_map_to_null_otherwise(
    spark, report, column, known, unknown
):
    assert (
        None
        not in report(create_ride_facts_df(spark, column, [known]), strict=True)
        .first()
        .asDict()
        .values()
    )
    assert (
        None
        in report(create_ride_facts_df(spark, column, [unknown]))
        .first()
        .asDict()
        .values()
    )
    with pytest.raises(PySparkException, match="unknown code|invalid departure_time"):
        report(
            create_ride_facts_df(spark, column, [known, unknown]), strict=True
        ).collect()


def test_run_reports_writes_six_outputs_and_unpersists_cache(spark, tmp_path):
    table = loading.load_export(
        create_ride_orders_df(spark, make_ride(1), make_ride(None)),
        "rides",
        str(tmp_path / "rides"),
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    report_dfs = reports.run_reports(spark, table.path, str(tmp_path / "reports"))
    assert {path.name for path in (tmp_path / "reports").iterdir()} == report_dfs.keys()
    assert len(report_dfs) == 6
    assert collect_sorted_rows(report_dfs["weekday"]) == [("星期二", 1)]
    assert table.quarantine("export_rows").read().count() == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_refresh_totals_does_not_read_unchanged_partitions(spark, tmp_path):
    rides_table = loading.load_export(
        create_ride_orders_df(spark, make_ride(1, day=1), make_ride(2, day=2)),
        "rides",
        str(tmp_path / "rides"),
    )
    totals_table = VersionedTable(spark, tmp_path / "totals", reports.PARTITION_TOTALS)
    reports.refresh_totals(rides_table, totals_table)
    (unchanged_file,) = (tmp_path / "rides").glob("**/partitionpath=2022-4-1/*.parquet")
    unchanged_file.write_bytes(b"made unreadable for the test")
    rides_table.delete(
        add_partition_and_timestamp(create_ride_orders_df(spark, make_ride(2, day=2)))
    )
    rides_table.upsert(
        add_partition_and_timestamp(
            create_ride_orders_df(spark, make_ride(3), make_ride(4))
        ),
        tiebreak=["line_no"],
    )
    refreshed_df = reports.refresh_totals(rides_table, totals_table)
    assert collect_sorted_rows(refreshed_df.select("partitionpath", "total")) == [
        ("2022-4-1", 1),
        ("2022-4-5", 2),
    ]


def test_rejected_lines_report_first_validation_error(spark):
    expected_errors = {
        make_ride_csv_line(
            1, county='"a,b"', departure_time="never", product_id="+09"
        ): (None, None),
        make_ride_csv_line(1) + ",": ("field_count", None),
        "x": ("field_count", None),
        make_ride_csv_line(None, type=" 0", pre_total_fee="NaN"): (
            "bad_number",
            "type",
        ),
        make_ride_csv_line(2**63): ("bad_number", "order_id"),
        RIDE_HEADER: ("bad_number", "order_id"),
        make_ride_csv_line('""'): ("missing_key", None),
    }
    parsed_df = parse_ride_lines(csv_lines(spark, *expected_errors, "", " \t"))
    assert [(row.reason, row.bad_column) for row in parsed_df.collect()] == list(
        expected_errors.values()
    )


def test_unpack_archive_preserves_line_content(spark, tmp_path):
    lines = [' "a,\\" ', "", "#x", "line_no,file_name,a", "岚" * 5000, '"two\nlines"\r']
    unpack_archive(csv_lines(spark, *lines, file_name="a, b/ü.csv"), str(tmp_path))
    assert [
        line for *_, line in sorted(read_lines(spark, str(tmp_path), CRLF).collect())
    ] == lines


def test_unpack_archive_splits_large_files_into_ordered_parts_with_headers(
    spark, tmp_path
):
    lines = [
        (-1, "z", "head z"),
        (0, "z", "0"),
        (1, "a", "head a"),
        (2, "a", "2"),
        (3, "z", "3"),
        (4, "z", "4"),
    ]
    unpack_archive(
        local_frame(spark, lines, RIDE_CSV_LINES.schema).repartition(3),
        str(tmp_path),
        part_bits=2,
    )
    parts = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("*/part-*"))
    ]
    assert parts == [
        ["head z"],
        ["head z", "0"],
        ["head a", "2"],
        ["head z", "3"],
        ["head z", "4"],
    ]


def test_load_csv_treats_blank_first_line_as_header_without_dropping_rides(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        f"\n{make_ride_csv_line(1)}\n\n{RIDE_HEADER}\n{make_ride_csv_line(2)}"
    )
    table = loading.load_csv(
        spark, str(tmp_path / "in"), "rides", str(tmp_path / "rides")
    )
    assert collect_sorted_rows(table.snapshot().select("order_id")) == [(1,), (2,)]
    assert collect_sorted_rows(
        table.quarantine("csv_lines").read().select("line_text")
    ) == [(RIDE_HEADER,)]


def test_schema_inference_uses_names_from_first_header_and_types_from_all_files(
    spark, tmp_path, capsys
):
    first_header = "order_id,departure_time,fee,big,note,none,year,month,day"
    second_header = "a,b,c,d,e,f,g,h,i"
    files = {
        "a.csv": [
            first_header,
            "01,1970-01-01 00:01:00,1,1,7,,2022,04,05",
            "",
            first_header,
            "short",
            ",,2.5,,x,,2022,4,5",
        ],
        "b.csv": [
            second_header,
            second_header,
            '1,1970-01-01 00:01:00,3,2147483648,"a,b",,2022,4,5',
            "2,,,,,,,,",
        ],
    }
    (tmp_path / "in").mkdir()
    for file_name, lines in files.items():
        (tmp_path / "in" / file_name).write_text("\n".join(lines))
    loading.load_export(
        create_ride_orders_df(spark, make_ride(9)), "rides", str(tmp_path / "rides")
    )
    table = loading.load_inferred_csv(
        spark, str(tmp_path / "in"), "rides", str(tmp_path / "rides")
    )
    assert "big: long" in capsys.readouterr().out
    summary_df = summarise_columns(table.snapshot().drop(COMMIT_TIME))
    assert [
        row[1:]
        for row in collect_sorted_rows(summary_df.filter("partitionpath = '2022-4-5'"))
    ] == [
        ("big", "bigint", 1, 2147483648),
        ("departure_time", "timestamp", 1, None),
        ("fee", "double", 1, 3),
        ("none", "string", 0, None),
        ("note", "string", 1, None),
        ("order_id", "int", 1, 1),
        ("ts", "bigint", 1, 60),
    ]
    assert collect_sorted_rows(
        summary_df.filter("partitionpath IS NULL AND filled > 0")
    ) == [(None, "order_id", "int", 1, 2)]
    assert collect_sorted_rows(
        table.quarantine("csv_lines").read().select("reason")
    ) == [("field_count",), ("missing_key",)]


def test_repair_moves_and_deduplicates_rides_in_one_commit_and_is_idempotent(
    spark, tmp_path
):
    rides_df = create_ride_orders_df(
        spark,
        *(
            make_ride(0, pre_total_fee=1),
            make_ride(0, day=9, pre_total_fee=2),
            make_ride(0, day=7, pre_total_fee=3, county="kept"),
        ),
        *(
            make_ride(1, day=6, departure_time="soon"),
            make_ride(2, year=None, month=None, day=None),
            make_ride(3),
        ),
    )
    table = loading.load_export(rides_df, "rides", str(tmp_path), NUMBERED_RIDE_TABLE)
    version_before = table.version()
    version_after = repair_rides(table)
    report_df = repair_report(table, version_before, version_after)
    assert collect_sorted_rows(
        report_df.select(
            "order_id", "partitionpath", "old_partitionpath", "county", "dropped"
        )
    ) == [
        (0, "2022-4-5", "2022-4-7", "kept", 2),
        (1, "2022-4-6", "2022-4-6", None, 0),
        (2, "2022-4-5", None, None, 0),
        (3, "2022-4-5", "2022-4-5", None, 0),
    ]
    assert version_after.sequence == version_before.sequence + 1
    assert table.snapshot(version_before.instant).count() == 6
    assert repair_rides(table) == version_after


def test_load_csv_breaks_ties_by_file_and_line_and_overwrites_table(spark, tmp_path):
    write_csv(tmp_path / "old" / "a.csv", make_ride_csv_line(9, day=1))
    write_csv(
        tmp_path / "new" / "a.csv",
        *(
            make_ride_csv_line(line_no % 2, pre_total_fee=line_no)
            for line_no in range(300)
        ),
        "junk",
    )
    later_lines = [
        make_ride_csv_line(1, pre_total_fee=-1),
        make_ride_csv_line(0, departure_time="soon"),
        make_ride_csv_line(0, day=6),
    ]
    write_csv(tmp_path / "new" / "b.csv", *later_lines, ending="\r\n")
    write_csv(tmp_path / "new" / "c.csv")
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        for input_dir in ("old", "new"):
            table = loading.load_csv(
                spark, str(tmp_path / input_dir), "rides", str(tmp_path / "rides")
            )
    stored_df = table.snapshot().select("order_id", "partitionpath", "pre_total_fee")
    assert collect_sorted_rows(stored_df) == [
        (0, "2022-4-5", 298),
        (0, "2022-4-6", 12),
        (1, "2022-4-5", -1),
    ]
    assert collect_sorted_rows(
        table.quarantine("csv_lines").read().select("reason", "line_text")
    ) == [("field_count", "junk")]


def test_corrections_are_applied_even_with_older_departure_time(spark, tmp_path):
    table = loading.load_export(
        create_ride_orders_df(spark, make_ride(1), make_ride(2), make_ride(3, day=4)),
        "rides",
        str(tmp_path / "rides"),
    )
    version_before = table.version()
    write_csv(
        tmp_path / "in" / "a.csv",
        make_ride_csv_line(1, departure_time="2022-04-05 07:00:00"),
        make_ride_csv_line(3),
    )
    corrected_df = loading.apply_corrections(table, str(tmp_path / "in"))
    assert collect_sorted_rows(corrected_df.select("order_id", "outcome")) == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
        (3, "kept"),
    ]
    assert table.version().differing_partitions(version_before) == {"2022-4-5"}


def test_ingest_csv_loads_each_file_once_regardless_of_order_or_age(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "rides", loading.STREAMED_RIDE_TABLE)
    settings = StreamSettings("landing", str(tmp_path / "checkpoint"), drain=True)
    for file_name, fee in [("b.csv", 2), ("a.csv", 1), ("a.csv", 1)]:
        write_csv(
            tmp_path / "in" / file_name,
            make_ride_csv_line(1, pre_total_fee=fee),
            "junk",
        )
        os.utime(tmp_path / "in" / file_name, (0, datetime(2022, fee, 1).timestamp()))
        await_stream(loading.ingest_csv(table, str(tmp_path / "in"), settings))
    assert collect_sorted_rows(table.snapshot().select("pre_total_fee")) == [(2,)]
    assert (
        len(table.timeline.instants())
        == table.quarantine("csv_lines").read().count()
        == 2
    )


def test_partitions_are_compared_as_dates(spark, tmp_path):
    rides_df = create_ride_orders_df(
        spark,
        make_ride(1, day=9),
        make_ride(2, day=10),
        make_ride(3, day=31),
        make_ride(4, month=None),
    )
    table = loading.load_export(rides_df, "rides", str(tmp_path))
    report_df = reports.date_range_report(table, date(2022, 4, 2), date(2022, 4, 9))
    assert collect_sorted_rows(report_df) == [(date(2022, 4, 9), 3, 1, 12.0)]
    assert len(report_df.inputFiles()) == 1
    counts_df = loading.expire_partitions(table, date(2022, 4, 10)).select(
        "partitionpath", "rows_after"
    )
    assert dict(counts_df.collect()) == {
        "2022-4-9": 0,
        "2022-4-10": 1,
        "2022-4-31": 1,
        "2022-5": 1,
    }


def test_inferred_column_types_fit_all_values(spark):
    lines_df = csv_lines(
        spark,
        "int,bigint,double,timestamp,string,string",
        "007,1,1,2022-04-05 08:00:00,1,",
        "int,bigint,double,timestamp,string,string",
        "too,short",
        '"-1",2147483648,9223372036854775808,, 2,',
    )
    inferred_columns = infer_csv_types(lines_df).orderBy("position").collect()
    assert [row.inferred_type for row in inferred_columns] == [
        row.column_name for row in inferred_columns
    ]
    assert [row.filled for row in inferred_columns] == [2, 2, 2, 1, 2, 0]


def test_peak_load_includes_rides_from_earlier_days_and_uses_exclusive_end_time(spark):
    def make_timed_ride(order_id, day_and_time, duration_minutes):
        return make_ride(
            order_id,
            departure_time=f"2022-04-{day_and_time}:00",
            normal_time=duration_minutes,
        )

    rides_df = create_ride_orders_df(
        spark,
        make_timed_ride(1, "05 23:00", "3000"),
        make_timed_ride(2, "05 23:30", "30"),
        make_timed_ride(3, "06 00:00", "10"),
        make_timed_ride(4, "06 00:10", "10"),
        make_timed_ride(5, "06 00:10", "ten"),
        make_timed_ride(6, "08 01:00", "1"),
    )
    peaks = collect_sorted_rows(
        demand.peak_load(deduplicate_rides(rides_df)).select("peak_time", "peak")
    )
    assert peaks == [
        (datetime(2022, 4, 5, 23, 30), 2),
        (datetime(2022, 4, 6), 2),
        (datetime(2022, 4, 8, 1), 1),
    ]
