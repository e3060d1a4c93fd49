"""End-to-end plan tests that check small edge-case datasets against hand-computed results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.plans.catalog import all_plans
from curbside.sources.datasets import ALL_DATASETS
from tests.samples import (
    NOON,
    RIDE_HEADER,
    at,
    add_row_numbers,
    order,
    make_ride,
    make_ride_csv_line,
)
from tests.support import collect_sorted_rows

FIRST, SECOND, THIRD = (f"2022040{day}000000000" for day in (1, 2, 8))
BAD_COMMIT_INSTANT = "20220406220745318"


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on datasets given as lists of dicts. Line numbers and change IDs are assigned in list order."""

    def run_plan(plan_name: str, **datasets) -> list[tuple]:
        for dataset in ALL_DATASETS:
            if dataset.name in datasets:
                records = add_row_numbers(
                    add_row_numbers(datasets[dataset.name]), "change_id"
                )
                table = pa.Table.from_pylist(
                    records, to_arrow_schema(StructType.fromDDL(dataset.schema))
                )
                pq.write_table(table, tmp_path / f"{dataset.name}.parquet")
        return collect_sorted_rows(all_plans()[plan_name](spark, str(tmp_path)))

    return run_plan


def rides(*overrides: dict) -> list[dict]:
    return [make_ride(order_id, **fields) for order_id, fields in enumerate(overrides)]


def change(
    commit_time: str, uuid: str, ts=None, operation: str = "upsert", **fields
) -> dict:
    return {
        "commit_time": commit_time,
        "uuid": uuid,
        "ts": ts,
        "operation": operation,
    } | fields


def log(*key_value_pairs, arrivals=None) -> list[dict]:
    """Build order messages with consecutive offsets. Arrival times are given in minutes after noon."""
    return [
        {
            "msg_key": key and key.encode(),
            "msg_value": value and value.encode(),
            "topic": "orders",
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": NOON
            + timedelta(minutes=arrivals[offset] if arrivals else offset),
        }
        for offset, (key, value) in enumerate(key_value_pairs)
    ]


def test_product_and_timeliness_codes_map_to_labels(run):
    codes = [(1, 0), *[(2, 1)] * 2, *[(3, 1)] * 3, *[(4, 2)] * 4, *[(9, 2)] * 5]
    orders = rides(
        *(
            {"product_id": product_id, "type": order_type}
            for product_id, order_type in codes
        )
    )
    product_counts = {
        "滴滴专车": 1,
        "滴滴企业专车": 2,
        "滴滴快车": 3,
        "滴滴企业快车": 4,
        None: 5,
    }
    assert dict(run("report_product", ride_orders=orders)) == product_counts
    assert dict(run("report_timeliness")) == {"实时": 1, "预约": 5, None: 9}
    sql_rows = run("ride_sql_reports_run")
    assert {
        label: total for report, _, label, total in sql_rows if report == "product"
    } == product_counts
    assert [label for report, _, label, _ in sql_rows if report == "timeliness"] == [
        "实时",
        "预约",
        None,
    ]


def test_traffic_types_and_weekdays_map_to_labels(run):
    daily_fields = [
        {"traffic_type": day, "departure_time": f"2022-04-{4 + day:02d} 08:00:00"}
        for day in range(7)
    ]
    orders = rides(
        *(fields for count, fields in enumerate(daily_fields, 1) for _ in range(count))
    )
    report_rows = sorted(
        run("ride_reports_run", ride_orders=orders), key=lambda row: row[3]
    )
    assert [row[2] for row in report_rows if row[0] == "weekday"] == [
        f"星期{day}" for day in "一二三四五六日"
    ]
    traffic_labels = [
        "普通散客",
        "企业时租",
        "企业接机套餐",
        "企业送机套餐",
        "拼车",
        "接机",
        "送机",
    ]
    assert [row[2] for row in report_rows if row[0] == "traffic"] == traffic_labels


def test_quality_checks_count_every_row_under_every_check_it_fails(run):
    orders = [
        make_ride(1, pre_total_fee=15, start_dest_distance=50000, traffic_type=302),
        make_ride(
            1, pre_total_fee=15.5, start_dest_distance=50001, product_id=5, day=6
        ),
        make_ride(
            None,
            pre_total_fee=100.5,
            type=2,
            traffic_type=7,
            day=31,
            departure_time="2022-04-05 08:00",
        ),
        {},
    ]
    results = run("ride_quality_checks", ride_orders=orders)
    assert {checked_count for _, checked_count, _ in results} == {4}
    assert [name for name, _, failed_count in results if failed_count == 1] == [
        "date_mismatch"
    ]
    assert sorted(failed_count for *_, failed_count in results) == [1] + [2] * 8


def test_cross_partition_duplicates_keep_latest_departure(run):
    null_date = {"year": None, "month": None, "day": None}
    orders = [
        make_ride(0),
        make_ride(0, **null_date),
        make_ride(0, day=6, departure_time="soon"),
        make_ride(1),
        make_ride(1),
    ]
    assert run("ride_cross_partition_orders", ride_orders=orders) == [
        (0, None, 3, True),
        (0, "2022-4-5", 3, False),
        (0, "2022-4-6", 3, False),
    ]


def test_fare_of_exactly_three_times_median_is_not_an_outlier(run):
    fees = [2.9, 3, 9, 10, 27, 27.5]
    orders = rides(
        *({"pre_total_fee": fee} for fee in fees),
        {"pre_total_fee": 99, "start_dest_distance": 5000},
    )
    assert run("ride_fare_outliers", ride_orders=orders) == [
        (0, "2022-4-5", 3, 4, 2.9, 9, "low"),
        (5, "2022-4-5", 3, 4, 27.5, 9, "high"),
    ]


def test_hours_with_equal_demand_share_a_rank(run):
    times = ["03 23:59:59", "10 23:00:00", "04 00:00:00", "04 00:59:59", "04 01:00:00"]
    orders = rides(
        *(
            {"departure_time": f"2022-04-{time}", "type": n % 2}
            for n, time in enumerate(times)
        )
    )
    assert run(
        "ride_hourly_demand",
        ride_orders=[
            *orders,
            make_ride(8, city_id=None),
            make_ride(9, departure_time=None),
        ],
    ) == [
        (None, 2, 8, 1, 0, 1.0, 1),
        ("C001", 1, 0, 2, 1, 0.4, 1),
        ("C001", 1, 1, 1, 0, 0.2, 3),
        ("C001", 7, 23, 2, 1, 0.4, 1),
    ]


def test_weekly_trend_window_uses_calendar_days(run):
    orders = rides(
        *({"departure_time": f"2022-04-0{day} 00:00:00"} for day in (1, 1, 7, 8))
    )
    assert [row[1:] for row in run("ride_daily_trend", ride_orders=orders)] == [
        (date(2022, 4, 1), 2, 2, None),
        (date(2022, 4, 7), 1, 3, None),
        (date(2022, 4, 8), 1, 2, 0.5),
    ]


def test_pickup_waits_exclude_prebooked_rides_and_early_arrivals(run):
    arrivals = ["07:59:59", "08:00:00", "08:00:10", "08:00:30", "08:01:00"]
    orders = rides(*({"arrive_time": f"2022-04-05 {time}"} for time in arrivals))
    prebooked_ride = make_ride(9, type=1, arrive_time="2022-04-05 09:00:00")
    assert run("ride_pickup_waits", ride_orders=[*orders, prebooked_ride]) == [
        ("C001", 3, 4, 25.0, 10, 60)
    ]


def test_top_routes_break_ties_by_grid_cell_and_are_limited_to_ten(run):
    def make_route(dest_lng: float, fee=None, start_lng: float = -0.001) -> dict:
        return {
            "starting_lng": start_lng,
            "starting_lat": 0.0,
            "dest_lng": dest_lng,
            "dest_lat": 1.0,
            "pre_total_fee": fee,
        }

    orders = rides(
        *map(make_route, range(11)),
        make_route(10, fee=8),
        make_route(181),
        make_route(5, start_lng=0),
    )
    results = run("ride_top_routes", ride_orders=orders)
    assert results[:2] == [
        ("C001", 1, -1, 0, 1000, 100, 2, 8.0),
        ("C001", 2, -1, 0, 0, 100, 1, None),
    ]
    assert [row[4] for row in results[2:]] == list(range(100, 900, 100))


def test_hotspot_cells_connect_diagonally_but_not_across_sparse_cells(run):
    cells = (
        [(1, 2)] * 6
        + [(2, 1)] * 6
        + [(4, 1)] * 6
        + [(3, 1), *((9, y) for y in range(4))]
    )
    orders = rides(
        *(
            {"starting_lng": (x + 0.5) / 100, "starting_lat": (y + 0.5) / 100}
            for x, y in cells
        )
    )
    assert [row[1:] for row in run("ride_pickup_hotspots", ride_orders=orders)] == [
        (1, 2, 6, 1, 2, 12),
        (2, 1, 6, 1, 2, 12),
        (4, 1, 6, 4, 1, 6),
    ]


def test_cube_distinguishes_subtotals_from_null_codes(run):
    cube = run(
        "ride_report_cube",
        ride_orders=rides(
            {"product_id": None, "pre_total_fee": None}, {"pre_total_fee": -2}
        ),
    )
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (3, 4, 7)] == [
        (3, None, None, None, 1, None),
        (3, 3, None, None, 1, -2.0),
        (4, None, 0, 0, 2, -2.0),
        (7, None, None, None, 2, -2.0),
    ]


def test_values_between_buckets_are_labeled_none(run):
    distance_fee_pairs = [(10000, 15), (0, 15.5), (50001, 100), (50001.5, 100.5)]
    orders = rides(
        *(
            {"start_dest_distance": distance_m, "pre_total_fee": fee}
            for distance_m, fee in distance_fee_pairs
        )
    )
    assert run("ride_price_by_distance", ride_orders=orders) == [
        ("0_10", "0_15", 1, 0.5),
        ("0_10", "none", 1, 0.5),
        ("50+", "100+", 1, 1.0),
        ("none", "51_100", 1, 1.0),
    ]


def test_bulk_delete_does_not_match_zero_padded_partition_and_prints_row_counts(
    run, capsys
):
    delete_keys = [
        (1, "2022-4-5"),
        (1, "2022-4-5"),
        (2, "2022-04-05"),
        (3, ""),
        (None, "2022-4-5"),
    ]
    requests = [
        {"order_id": order_id, "partitionpath": partition}
        for order_id, partition in delete_keys
    ]
    assert run(
        "ride_delete_audit",
        ride_orders=[make_ride(1), make_ride(2)],
        ride_deletes=requests,
    ) == [
        (None, "2022-4-5", 1, "unknown_key"),
        (1, "2022-4-5", 2, "deletes"),
        (2, "2022-04-05", 1, "other_partition"),
        (3, None, 1, "unknown_key"),
    ]
    assert [row[0] for row in run("ride_bulk_delete")] == [2]
    assert "2 rows before, 1 after" in capsys.readouterr().out


def test_delivery_summary_includes_every_input_file(run):
    lines = [
        RIDE_HEADER,
        make_ride_csv_line(1),
        make_ride_csv_line(2, day=9),
        make_ride_csv_line(None, day=1),
        RIDE_HEADER,
        "short",
        "",
    ]
    files = {"a": lines, "b": [RIDE_HEADER], "c": [RIDE_HEADER, " "]}
    records = [
        {"file_name": name, "line_text": line}
        for name, file_lines in files.items()
        for line in file_lines
    ]
    assert run("ride_delivery_summary", ride_csv_lines=records) == [
        ("a", 2, 1, 1, 1, date(2022, 4, 5), date(2022, 4, 9)),
        ("b", 0, 0, 0, 0, None, None),
        ("c", 0, 0, 0, 0, None, None),
    ]


def test_stream_ingest_without_input_files_produces_empty_table(run):
    assert run("ride_csv_stream_ingest", ride_csv_lines=[]) == []


def test_history_and_commit_stats_track_deleted_and_reinserted_trip(run):
    changes = [
        *(
            change(FIRST, "a", 5, fare=1),
            change(FIRST, "a", None, fare=2, partitionpath=""),
            change(FIRST, "b"),
        ),
        *(
            change(SECOND, "a", operation="delete"),
            change(SECOND, "x", operation="delete"),
        ),
        *(change(THIRD, "a", 1, fare=3), change(THIRD, "b")),
    ]
    assert [row[2:] for row in run("trip_version_history", trip_changes=changes)] == [
        (1, FIRST, SECOND, "delete", 5, 1),
        (2, THIRD, None, None, 1, 3),
        (1, FIRST, THIRD, "upsert", None, None),
        (2, THIRD, None, None, None, None),
    ]
    assert run("trip_commit_stats") == [
        (FIRST, 3, 1, 2, 0, 0, 0, 2),
        (SECOND, 2, 0, 0, 0, 1, 1, 1),
        (THIRD, 2, 0, 1, 1, 0, 0, 2),
    ]
    assert run("trip_commit_list") == [(THIRD, 1, 2, True)]


def test_stale_writes_include_older_or_null_timestamps_but_not_deletes(run):
    update_timestamps = {"older": 4, "equal": 5, "missing": None}
    changes = [change(FIRST, uuid, 5) for uuid in [*update_timestamps, "deleted"]] + [
        change(SECOND, *pair) for pair in update_timestamps.items()
    ]
    assert run(
        "trip_stale_writes",
        trip_changes=[*changes, change(SECOND, "deleted", operation="delete")],
    ) == [
        ("missing", None, SECOND, FIRST, None, 5),
        ("older", None, SECOND, FIRST, 4, 5),
    ]


def test_rollback_restores_deleted_trips_and_replays_later_commits(run):
    changes = [
        *(change(FIRST, uuid, 1) for uuid in "abc"),
        *(
            change(BAD_COMMIT_INSTANT, "a", operation="delete"),
            change(BAD_COMMIT_INSTANT, "b", 2),
            change(BAD_COMMIT_INSTANT, "new", 2),
        ),
        change(THIRD, "c", 0),
    ]
    results = run("trip_rollback", trip_changes=changes)
    assert [(row[0], row[2], row[-1]) for row in results] == [
        ("a", 1, True),
        ("b", 1, False),
        ("c", 0, False),
    ]


def test_schema_evolution_leaves_new_field_null_in_previous_version(run):
    lines = [{"line_text": '{"uuid": "a", "fare": 2, "seats": 4}'}]
    assert run(
        "trip_schema_evolution",
        trip_changes=[change(FIRST, "a"), change(FIRST, "b")],
        trip_json_lines=lines,
    ) == [
        ("after", "a", None, "20220411030000000", 2.0, "seats", "bigint", "4"),
        ("after", "b", None, FIRST, None, None, None, None),
        ("before", "a", None, FIRST, None, None, None, None),
        ("before", "b", None, FIRST, None, None, None, None),
    ]


def test_incremental_pull_excludes_oldest_commit_and_stale_updates(run):
    messages = log(
        order("a", 5),
        order("b"),
        order("a", 0, 3),
        order("b", 1, 1),
        arrivals=[0, 59.9, 60, 60],
    )
    assert run("order_incremental_pull", order_messages=messages) == [
        ("b", "2022-04-05", "20220405130000000", 0, 3, "1")
    ]


def test_lateness_and_completeness_at_midnight_boundary(run):
    messages = log(
        order("a", 2),
        order("b", 2),
        order("c", 0),
        ("d", "{"),
        arrivals=[1, 719, 720, 9999],
    )
    assert run("order_lateness", order_messages=[*messages, messages[2]]) == [
        (0, 3, 1, 1, 120_000, 43_200_000)
    ]
    completeness_rows = [row[1:] for row in run("order_day_completeness")]
    assert completeness_rows == [
        (4, 0, 2),
        (4, 1, 0),
        (4, 6, 0),
        (4, 24, 0),
        (4, 48, 0),
        (4, 72, 0),
    ]


def test_order_updated_after_midnight_counts_on_both_days(run):
    messages = log(
        order("a", 0, orderMoney="1.005"),
        order("a", 720, 3, orderMoney=1e16),
        order("b", 1, orderMoney="free", userId=None),
        order("b", 0, 1),
        order(" "),
    )
    assert run("order_daily_revenue", order_messages=messages) == [
        ("2022-04-05", "0", 2, 1, 101),
        ("2022-04-06", "3", 1, 1, 10**18),
    ]
    assert run("order_double_counts") == [
        ("2022-04-05", 2, 1, 101),
        ("2022-04-06", 1, 0, 0),
    ]


def test_complete_status_totals_are_printed_after_each_batch(run, capsys):
    messages = (
        log(order("a", status=3), order(None, status="3"), ("b", "{"), order("c")) * 500
    )
    expected_totals = [(None, 500, at(2)), ("0", 500, at(3)), ("3", 1000, at(1))]
    assert run("order_stream_status_totals", order_messages=messages) == expected_totals
    batches = [
        text.splitlines()[2:]
        for text in capsys.readouterr().out.split("status-totals, batch ")[1:]
    ]
    assert len(batches) > 1
    assert sorted(line.split(" | ")[:2] for line in batches[-1]) == [
        ["0", "500"],
        ["3", "1000"],
        ["NULL", "500"],
    ]


def test_area_lookup_uses_narrowest_matching_ip_range(run):
    bounds = [(0, -1, "anywhere"), (-2, -1, "top"), (-2, -1, "top again"), (1, 1, None)]
    ip_ranges = [
        {"range_id": n, "first_ip": first_ip, "last_ip": last_ip, "area": area}
        for n, (first_ip, last_ip, area) in enumerate(bounds)
    ]
    ip_addresses = [
        "255.255.255.254",
        "255.255.255.254",
        "255.255.255.253",
        "0.0.0.1",
        "01.0.0.0",
    ]
    messages = log(*(order("a", status=3, ip=ip) for ip in ip_addresses), order("open"))
    assert [
        row[1:]
        for row in run(
            "order_stream_area_revenue", order_messages=messages, ip_ranges=ip_ranges
        )
    ] == [
        (None, 2, 2100),
        ("anywhere", 1, 1050),
        ("top", 1, 1050),
    ]


def test_ip_at_half_percent_threshold_is_frequent(run):
    ip_addresses = ["busy"] * 5 + ["quiet"] * 2 + [str(n) for n in range(993)] + [None]
    messages = log(*(order("a", ip=ip) for ip in ip_addresses))
    ((ip, estimated_count, total),) = run(
        "order_stream_frequent_ips", order_messages=messages
    )
    assert (ip, total) == ("busy", 1000)
    assert abs(estimated_count - 5) <= 1
