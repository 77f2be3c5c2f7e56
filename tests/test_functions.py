from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docmart.functions import numbers, shop, times
from tests.helpers import column, make_df, utc


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(input, expected)`` pairs of a given input type."""

    def assert_cases(column_fn, input_type, cases):
        input_df = make_df(
            spark,
            f"place int, value {input_type}",
            [(index, case[0]) for index, case in enumerate(cases)],
        )
        result = input_df.orderBy("place").select(
            column_fn(F.col("value")).alias("result")
        )
        assert column(result, "result") == [case[1] for case in cases]

    return assert_cases


def test_parse_time_accepts_only_the_strict_format(check):
    valid_cases = [
        ("2024-03-10 02:30:00", utc("2024-03-10 02:30")),
        ("2024-02-29 23:59:59.5", utc("2024-02-29 23:59:59.500")),
        ("2024-01-01 02:00:00.000001+03:00", utc("2023-12-31 23:00:00.000001")),
    ]
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    invalid_inputs += [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00Z",
        "",
        None,
    ]
    check(
        times.parse_time,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_utc_time_rejects_offsets_and_sub_microsecond_precision(check):
    cases = [
        ("2024-01-01 00:00:00.123456", utc("2024-01-01 00:00:00.123456")),
        ("2024-01-01 00:00:00.1234567", None),
        ("2024-01-01 00:00:00+00:00", None),
    ]
    check(times.parse_utc_time, "string", cases)


def test_format_time_omits_zero_fractional_seconds(check):
    texts = [
        "2024-03-10 02:30:00",
        "2024-07-01 00:00:00.100000",
        "1969-12-31 23:59:59.999999",
    ]
    check(
        times.format_time,
        "timestamp",
        [(utc(text), text) for text in texts] + [(None, None)],
    )


def test_date_and_hour_truncation_use_utc(check):
    timestamps = [
        utc("2024-03-10 00:00"),
        utc("2024-03-10 23:59:59.999999"),
        utc("1969-12-31 23:59:59.500"),
    ]
    check(
        times.utc_date,
        "timestamp",
        list(
            zip(timestamps, [date(2024, 3, 10), date(2024, 3, 10), date(1969, 12, 31)])
        ),
    )
    hour_cases = [
        (ts, ts.replace(minute=0, second=0, microsecond=0)) for ts in timestamps
    ]
    check(lambda ts: times.hour_start(times.epoch_hour(ts)), "timestamp", hour_cases)


def test_whole_days_between_counts_24_hour_periods_not_calendar_days(check):
    as_of = times.timestamp_or_now(datetime(2024, 1, 10, 1))
    cases = [
        (utc("2024-01-09 23:00"), 0),
        (utc("2024-01-01 01:00"), 9),
        (utc("2024-01-01 01:00:00.000001"), 8),
        (utc("2024-01-11 13:00"), -1),
    ]
    check(lambda ts: times.whole_days_between(ts, as_of), "timestamp", cases)


def test_divide_and_round_rounds_half_away_from_zero_without_double_rounding(check):
    cases = [
        (150_000_000, 3),
        (149_999_999, 2),
        (-150_000_000, -3),
        (-149_999_999, -2),
        (0, 0),
        (None, None),
    ]
    check(
        lambda micros: numbers.divide_and_round(micros, times.MICROS_PER_MINUTE),
        "bigint",
        cases,
    )
    mean_cases = [(201, Decimal("1.00")), (16, Decimal("12.63")), (0, None)]
    check(
        lambda count: numbers.hundredths_to_decimal(
            numbers.divide_and_round(F.lit(20200), count)
        ),
        "bigint",
        mean_cases,
    )


def test_decimal_sum_avoids_64_bit_overflow(spark):
    total = numbers.decimal_sum(F.lit(2**62))
    assert tuple(
        spark.range(8).agg(total, numbers.divide_and_round(total, 2**10)).first()
    ) == (2**65, 2**55)


def test_parse_int_accepts_only_ascii_integers(check):
    valid_cases = [
        ("4", 4),
        (" \t+05\r\n", 5),
        ("\x0b-1\x0c", -1),
        ("0" * 30 + "7", 7),
        ("-2147483648", -(2**31)),
    ]
    invalid_inputs = [
        "4.7",
        "5.0",
        "2147483648",
        "1_0",
        "1e1",
        "٣",
        "\xa04",
        "\x014",
        "+ 4",
        "+",
        "",
        None,
    ]
    check(
        numbers.parse_int,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_product_pages_must_end_in_ascii_digits(check):
    non_product_pages = [
        "/products/",
        "/products/7/photos",
        "/products/7\n",
        "/products/٣",
        "/Products/7",
        None,
    ]
    check(
        shop.product_shown,
        "string",
        [("/products/007", "prod_007")] + [(page, None) for page in non_product_pages],
    )
