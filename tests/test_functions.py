from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from martwright.functions import dates, money, text
from martwright.functions.hashing import fill_row_hash, with_row_hash
from martwright.functions.parsing import (
    month_digits,
    parse_number,
    parse_time,
    time_layout,
)
from tests.hostile_inputs import DATETIME_FORMATS
from tests.support import collect_rows, utc


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in collect_rows(
            df.select("position", function(F.col("value")).alias("result"))
        )
    ]


def test_parses_all_default_formats_with_ambiguous_dates_as_day_first(spark):
    timestamp = datetime(2020, 3, 4, 5, 6, 7)
    raw_values = [timestamp.strftime(fmt) for fmt in DATETIME_FORMATS]
    assert (
        evaluate(spark, parse_time, raw_values)
        == [timestamp] * 4 + [datetime(2020, 3, 4)] * 4
    )
    assert evaluate(spark, time_layout, raw_values) == list(range(8))
    assert evaluate(spark, month_digits, raw_values) == ["202003"] * 8


def test_invalid_or_partially_matching_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed timestamps.
    raw_values = [
        None,
        "",
        "4/3/2020",
        "31/02/2020",
        "03/31/2020",
        "0000-01-01",
        "+020-03-04",
        "٢٠٢٠-03-04",
        "2020-03/04",
    ]
    raw_values += [
        " 2020-03-04",
        "2020-03-04\n",
        "2020-03-04T05:06:07",
        "2020-03-04 24:00:00",
        "2020-03-04 05:06:07.123456",
    ]
    assert (
        evaluate(spark, parse_time, raw_values)
        == evaluate(spark, time_layout, raw_values)
        == [None] * len(raw_values)
    )


def test_custom_formats_are_tried_in_order_even_when_ambiguous(spark):
    formats = ["dd/MM/yyyy", "MM/dd/yyyy", "d.M.yyyy", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"]
    raw_values = [
        "04/03/2020",
        "03/31/2020",
        "4.3.2020",
        "2020-03-04T05:06:07.123456",
        "2020-03-04",
    ]
    assert evaluate(spark, lambda value: time_layout(value, formats), raw_values) == [
        0,
        1,
        2,
        3,
        None,
    ]


def test_parse_number_accepts_decimal_commas_signs_exponents_and_whitespace(spark):
    cases = {
        "10,5": "10.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +.5\t": "0.50",
        "7.": "7",
        "1,5E2": "150",
    }
    cases |= {
        "9999999999999999.994": "9999999999999999.99",
        "0e50": "0",
        "1e-999999999": "0",
    }
    assert evaluate(spark, parse_number, cases) == [
        Decimal(value) for value in cases.values()
    ]


def test_malformed_numbers_parse_to_null_and_default_applies_only_to_null_input(spark):
    raw_values = [
        "1.234,56",
        "",
        " ",
        "NaN",
        "Infinity",
        "1 2",
        "$1",
        "1e",
        "١٢",
        "\x001",
        "9999999999999999.995",
        "1e400",
    ]
    assert evaluate(
        spark, lambda value: parse_number(value, if_null=0), [None, *raw_values]
    ) == [0] + [None] * len(raw_values)


def test_strict_parsing_raises_on_malformed_number_but_allows_null(spark):
    def parse_strict(value):
        return parse_number(value, strict=True)

    assert evaluate(spark, parse_strict, [None, "1,5"]) == [None, Decimal("1.5")]
    with pytest.raises(SparkRuntimeException, match="Malformed number: 1.234,56"):
        evaluate(spark, parse_strict, ["1.234,56"])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.decimals(-(10**15), 10**15, places=3), min_size=30))
def test_numbers_are_rounded_half_away_from_zero(spark, values):
    raw_values = [str(value).replace(".", ",") for value in values]
    assert evaluate(spark, parse_number, raw_values) == [
        value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in values
    ]


def test_normalizes_codes_emails_and_flags(spark):
    assert evaluate(
        spark, text.normalize_code, [" sp ", "São Paulo", "\tsp", None]
    ) == ["SP", "SÃO PAULO", "\tSP", None]
    assert evaluate(spark, text.normalize_email, [" A@B.TEST"]) == [" a@b.test"]
    assert evaluate(spark, text.normalize_flag, ["yes ", "1"]) == ["YES ", "1"]
    assert evaluate(spark, text.read_flag, [" YES ", "0", "False", "y", None]) == [
        True,
        False,
        False,
        None,
        None,
    ]


def test_fold_accents_strips_precomposed_and_combining_accents(spark):
    raw_values = ["QUIRÃO\t", " Quirão", "한", None]
    assert evaluate(spark, text.fold_accents, raw_values) == [
        "quirao",
        "quirao",
        "한",
        None,
    ]


def test_label_at_returns_null_for_out_of_range_index(spark):
    assert evaluate(
        spark, lambda value: text.label_at(value, "ab", 1), [0, 1, 2, 3, None], "int"
    ) == [None, "a", "b", None, None]


def test_date_keys_round_trip(spark):
    days = [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]
    assert evaluate(spark, dates.date_key, days, "date") == [
        dates.date_to_day_key(day) for day in days
    ]
    assert (
        evaluate(spark, dates.date_of_key, [10101, 20240229, 99991231], "int") == days
    )
    assert evaluate(spark, dates.iso_weekday, days, "date") == [
        day.isoweekday() for day in days
    ]


def test_as_utc_handles_naive_and_aware_datetimes():
    assert dates.as_utc(datetime(2024, 1, 1, 12)) == utc("2024-01-01 12:00")
    assert dates.as_utc(
        datetime(2024, 1, 1, 22, tzinfo=timezone(timedelta(hours=-3)))
    ).date() == date(2024, 1, 2)


@pytest.mark.parametrize(
    ("amounts", "gross", "net"),
    [
        (("3", "10.50", "2"), "31.50", "29.50"),
        (("1", "5", None), "5.00", "5.00"),
        (("0.5", "0.01", "0.01"), "0.01", "-0.01"),
        ((None, "5", "1"), None, None),
        (("2", "9000000000000000", "9000000000000000"), None, "9000000000000000.00"),
    ],
)
def test_revenue_is_rounded_once_and_null_on_overflow(spark, amounts, gross, net):
    quantity, price, discount = (F.lit(amount).cast(money.MONEY) for amount in amounts)
    revenue_cols = money.gross_revenue(quantity, price), money.net_revenue(
        quantity, price, discount
    )
    assert collect_rows(
        spark.range(1), *(column.cast("string") for column in revenue_cols)
    ) == [(gross, net)]


def test_row_hash_matches_known_digests(spark):
    df = spark.createDataFrame(
        [
            ("C1", date(2001, 7, 10), "SHIPPED", Decimal("10.50")),
            (None, date(2001, 7, 10), None, None),
        ],
        "customer string, day date, status string, total decimal(18,2)",
    )
    assert collect_rows(with_row_hash(df, df.columns), "customer", "row_hash") == [
        (None, "070005d809db7c944810e2629727ea251da5ef2dde8708c0db0df91f4bbb41f7"),
        ("C1", "8f8e8f77579c8ce3612fb0604ea2c9c0d1bf34f117d0d4489fb1dc91cf91c0d5"),
    ]


def test_row_hash_serializes_values_by_data_type(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, utc("2001-07-10 01:02:03.9"))],
        "a bigint, b decimal(37,4), c boolean, d date, e timestamp",
    )
    assert (
        with_row_hash(df, df.columns).first().row_hash
        == sha256(b"0||0.0000||false||||2001-07-10 01:02:03").hexdigest()
    )


def test_fill_row_hash_preserves_existing_hashes_and_handles_missing_column(spark):
    df = spark.createDataFrame(
        [("a", None), ("b", "kept")], "name string, row_hash string"
    )
    assert collect_rows(fill_row_hash(df, ["name"])) == [
        ("a", sha256(b"a").hexdigest()),
        ("b", "kept"),
    ]
    assert collect_rows(fill_row_hash(df.drop("row_hash"), ["name"])) == collect_rows(
        with_row_hash(df, ["name"])
    )
