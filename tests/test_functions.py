"""Edge case tests for column expressions. The malformed strings are synthetic test data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, parse_json, unix_millis

from curbside.functions import addresses, geo, numbers, records, text, times
from curbside.functions.labels import label
from curbside.operators.frames import local_frame
from curbside.sources.parsing import with_json_object
from tests.support import sql_settings


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = local_frame(
            spark, [(value,) for value in cases], f"given {input_type}"
        )
        assert (
            dict(input_df.select("given", column_fn(F.col("given"))).collect()) == cases
        )

    return check_cases


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_functions_parse_strictly_and_use_utc_in_any_session_timezone(
    spark, check, zone
):
    invalid_inputs = [
        None,
        "",
        "2022-02-30 00:00:00",
        "2022-04-05 08:00",
        "2022-4-5 08:00:00",
        "2022-04-05T08:00:00",
        "2022-04-05 24:00:00",
        "2022-04-05 23:59:60",
        "2022-04-05 08:00:00\n",
        " 2022-04-05 08:00:00",
        "2022-04-05 08:00:00.000",
    ]
    # The last timestamp falls in a daylight saving time gap in America/New_York.
    valid_cases = {
        "1970-01-01 00:00:00": 0,
        "1969-12-31 23:59:59": -1,
        "2022-03-13 02:30:00": 1647138600,
    }
    with sql_settings(spark, {"spark.sql.session.timeZone": zone}):
        check(times.epoch_seconds, dict.fromkeys(invalid_inputs) | valid_cases)
        check(
            times.date_of, {-1: date(1969, 12, 31), 86400: date(1970, 1, 2)}, "bigint"
        )
        check(times.hour_of, {-1: 23, 3600: 1}, "bigint")
        check(times.weekday_of, {1647138600: 7, 1647216000: 1}, "bigint")
        check(
            times.format_millis,
            {1647138600050: "2022-03-13 02:30:00.050", -1: "1969-12-31 23:59:59.999"},
            "bigint",
        )


def test_order_timestamps_require_exactly_three_fractional_digits(check):
    cases = {
        "1970-01-01 00:00:01.250": 1250,
        "1970-01-01 00:00:01.25": None,
        "1970-01-01 00:00:01": None,
    }
    check(lambda col: unix_millis(times.parse_timestamp(col, millis=True)), cases)


def test_integer_parsing_rejects_malformed_and_out_of_range_values(check):
    invalid_cases = dict.fromkeys(
        ["2147483648", " 1", "1 ", "1.0", "1e3", "", "+", "٣", None]
    )
    check(
        lambda col: numbers.parse_number(col, "int"),
        invalid_cases | {"007": 7, "+5": 5, "-2147483648": -(2**31)},
    )


def test_double_parsing_rejects_malformed_and_non_finite_values(check):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1d", "0x1p3", "1e999", " 1.5", "1,5"]
    )
    check(
        lambda col: numbers.parse_number(col, "double"),
        invalid_cases | {"12": 12.0, "-1.5E+2": -150.0},
    )


def test_cents_round_half_away_from_zero(check):
    check(numbers.cents, {0.125: 13, -0.125: -13, 19.99: 1999, None: 0}, "double")
    check(
        numbers.text_cents,
        {"1.005": 101, "-1.005": -101, "1.0E2": 10000, "free": 0, "NaN": 0, None: 0},
    )


def test_sum_cents_is_exact_or_null_on_overflow(spark):
    amounts = [
        (1, "1e16"),
        (1, "0.01"),
        (2, "1e17"),
        (2, "-99999999999999999"),
        (3, "1e17"),
        (4, "-1e999"),
        (4, "1"),
    ]
    grouped = spark.createDataFrame(amounts, "group int, amount string").groupBy(
        "group"
    )
    totals_df = grouped.agg(numbers.sum_cents(numbers.text_cents(F.col("amount"))))
    assert dict(totals_df.collect()) == {1: 10**18 + 1, 2: 100, 3: None, 4: None}


def test_numbers_are_formatted_without_truncation_or_scientific_notation(check):
    check(
        lambda col: numbers.zero_pad(col, 3),
        {7: "007", 12345: "12345", -7: "-07", None: None},
        "int",
    )
    decimal_cases = {
        120.0: "120.0",
        35.5: "35.5",
        1e7: "10000000.0",
        -12345678.25: "-12345678.25",
        0.00012: "0.00012",
    }
    check(numbers.plain_decimal, decimal_cases, "double")


def test_ipv4_addresses_convert_between_integer_and_string(check):
    check(
        addresses.address_text,
        {0: "0.0.0.0", -1: "255.255.255.255", 167772417: "10.0.1.1", None: None},
        "int",
    )
    invalid_cases = dict.fromkeys(
        ["10.0.1", "10.0.1.256", "10.00.1.1", "10.0.1.1.", "10.0.1.1\n", "", None]
    )
    check(
        addresses.address_number,
        invalid_cases | {"255.255.255.255": 2**32 - 1, "10.0.1.1": 167772417},
    )


def test_non_blank_string_requires_code_point_above_space(check):
    check(
        text.is_filled,
        {None: False, "": False, " \t\r\n\x00": False, " k ": True, "\u00a0": True},
    )


def test_csv_parsing_preserves_commas_in_quoted_fields(check):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b", c,""': ["a,b", " c", ""],
        ',"open,end': ["", "open,end"],
        "": [""],
    }
    check(records.csv_fields, cases)


def test_json_must_be_exactly_one_object(spark):
    invalid_inputs = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '[{"a":1}]',
        "{'a':1}",
        "null",
        "7",
        "",
        None,
    ]
    invalid_inputs += ['{"a":1},{"a":2}]', '{"a":NaN}', '{"a":01}', '{"a":1,}']
    valid_cases = {
        '{"a": 123.40}': "123.4",
        ' {"b":{"a":2},"a":"\\u0041"} ': "A",
        '{"A":1}': None,
        '{"a":null}': None,
    }
    input_df = local_frame(
        spark,
        [(raw_json,) for raw_json in [*invalid_inputs, *valid_cases]],
        "given string",
    )
    parsed = dict(with_json_object(input_df, F.col("given"), ["a"], "string").collect())
    assert parsed == dict.fromkeys(invalid_inputs) | {
        raw_json: (value,) for raw_json, value in valid_cases.items()
    }


def test_cast_variant_returns_null_on_type_mismatch(check):
    def cast_json_as(type_name):
        return lambda col: records.cast_variant(parse_json(col), type_name)

    check(
        cast_json_as("bigint"),
        {"5": 5, "5.0": None, "5e0": None, '"5"': None, "9223372036854775808": None},
    )
    check(
        cast_json_as("double"),
        {"5": 5.0, "0.1": 0.1, "1e2": 100.0, '"5"': None, "true": None, "null": None},
    )
    check(cast_json_as("string"), {'"5"': "5", "5": None, "[]": None, "{}": None})


def test_cell_ids_decode_to_original_cell_coordinates(check):
    def round_trip(col):
        return array(
            *geo.cell_coordinates(geo.cell_id(geo.cell(col), geo.cell(-col / 2)))
        )

    check(
        round_trip,
        {180.0: [18000, -9000], -180.0: [-18000, 9000], 0.005: [0, -1]},
        "double",
    )


def test_label_distinguishes_null_from_unknown_codes(check):
    check(
        lambda col: label(col, {1: "one"}, "other"),
        {1: "one", 2: "other", None: None},
        "int",
    )


def test_sql_quoting_escapes_literals_and_identifiers(spark):
    raw_text = "it's a \\ and a `"
    assert (
        spark.sql(
            f"SELECT {text.quote_sql_literal(raw_text)} AS {text.quote_name(raw_text)}"
        ).first()[raw_text]
        == raw_text
    )
