"""Tests for the physical plan properties that jobs need to perform well at scale."""

import re

import pytest

from curbside.operators.joins import null_safe_join
from curbside.orders.loading import keyed_orders, keyless_messages
from curbside.orders.messages import faulty_messages, timed_events
from curbside.plans import orders, ride_analyses, ride_reports, trips
from curbside.rides.loading import accepted_rides, rejected_lines
from curbside.rides.shaping import parse_ride_lines
from curbside.sources.datasets import ORDER_MESSAGES, RIDE_CSV_LINES
from curbside.sources.text_files import drop_headers
from tests.support import get_executed_plan, count_shuffled_rows, sql_settings

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(ride_reports.report_product(spark, data_dir))
    pre_shuffle_plan = plan[plan.rindex("Exchange hashpartitioning") :]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert set(scanned_columns) == {
        "line_no",
        "order_id",
        "product_id",
        "departure_time",
        "year",
        "month",
        "day",
    }
    assert plan.count("Exchange hashpartitioning") == 2


def test_top_routes_applies_per_city_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(ride_analyses.ride_top_routes(spark, data_dir))
    assert re.search(r"WindowGroupLimit \[city_id#\d+\].* 10, Partial", plan)


def test_null_safe_join_with_aggregate_uses_aqe_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 50, -1) AS key", "hash(id) AS load"
    )
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "16",
    }
    with sql_settings(spark, low_skew_threshold_conf):
        assert "skew=true" in get_executed_plan(
            null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_copy_on_write_query_pushes_down_filter_and_avoids_shuffle(spark, data_dir):
    plan = get_executed_plan(trips.trip_top_fares(spark, data_dir))
    assert "GreaterThanOrEqual(fare,20.0)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_decoding_avoids_shuffles_and_python_udfs(spark, data_dir):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(orders.order_message_decode(spark, data_dir)),
    )


@pytest.mark.parametrize(
    ("step", "parses"),
    [(keyed_orders, 1), (timed_events, 1), (faulty_messages, 1), (keyless_messages, 0)],
)
def test_message_json_is_parsed_at_most_once(spark, data_dir, step, parses):
    assert (
        get_executed_plan(step(ORDER_MESSAGES.read(spark, data_dir))).count("from_json")
        == parses
    )


@pytest.mark.parametrize("step", [lambda df: df, accepted_rides, rejected_lines])
def test_csv_parsing_codegen_stays_below_jit_limit(spark, data_dir, capsys, step):
    step(parse_ride_lines(RIDE_CSV_LINES.read(spark, data_dir))).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


def test_drop_headers_does_not_shuffle_rows(spark, data_dir):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert (
            count_shuffled_rows(drop_headers(RIDE_CSV_LINES.read(spark, data_dir))) == 0
        )
