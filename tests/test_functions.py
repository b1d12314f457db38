"""Unit tests for column expressions. The malformed inputs are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import fast_settings, create_df
from tripledger.functions.delimited import split_fields, unquote
from tripledger.functions.numbers import (
    lenient_trip_distance,
    mean_distance,
    trip_distance,
)
from tripledger.functions.text import fold_text, folded, match_label
from tripledger.functions.times import (
    lenient_trip_time,
    loose_date,
    minutes_between,
    pad_hour,
    trip_date,
    trip_time,
)

UNPARSEABLE_START_TIMES = [
    *(
        None,
        "",
        "05-27-2025",
        "2025-05-27 08:30",
        "5-27-2025 08:30",
        "05/27/2025 08:30",
    ),
    *(
        " 05-27-2025 08:30",
        "05-27-2025 08:30 ",
        "05-27-2025 08:30\n",
        "05-27-2025 08:30:00",
    ),
    *("05-27-2025 24:00", "05-27-2025 8:60", "02-29-2025 8:30", "13-01-2025 8:30"),
    *("05-27-2025 008:30", "05-27-+025 8:30", "05-27-0000 8:30", "05-27-2025 ٨:30"),
]


def apply_column_function(spark, function, texts) -> dict:
    df = create_df(spark, "text STRING", [(text,) for text in texts])
    table = df.select("text", function(F.col("text")).alias("result")).toArrow()
    return dict(
        zip(table["text"].to_pylist(), table["result"].to_pylist(), strict=True)
    )


def assert_maps(spark, function, expected: dict) -> None:
    assert apply_column_function(spark, function, expected) == expected


def test_pad_hour_pads_only_single_digit_between_space_and_colon(spark):
    unchanged = [
        None,
        "05-27-2025 18:30",
        "8:30",
        "05-27-2025\t8:30",
        "05-27-2025 ٨:30",
    ]
    padded = {"05-27-2025 8:30": "05-27-2025 08:30", "x 8:30 9:10": "x 08:30 09:10"}
    assert_maps(spark, pad_hour, padded | {text: text for text in unchanged})


@pytest.mark.usefixtures("either_sql_mode")
def test_start_times_are_parsed_strictly_without_time_zone(spark):
    valid = {
        "05-27-2025 8:30": datetime(2025, 5, 27, 8, 30),
        "02-29-2024 23:59": datetime(2024, 2, 29, 23, 59),
        "03-10-2024 2:30": datetime(2024, 3, 10, 2, 30),
        "10-10-1582 00:00": datetime(1582, 10, 10),
    }
    invalid = dict.fromkeys(UNPARSEABLE_START_TIMES)
    assert_maps(spark, trip_time, valid | invalid)
    assert_maps(
        spark,
        trip_date,
        {text: timestamp.date() for text, timestamp in valid.items()} | invalid,
    )


@pytest.mark.usefixtures("either_sql_mode")
def test_lenient_start_time_parsing(spark):
    valid = [
        "5/7/2025 8:30",
        "2025-05-07 08:30:59",
        " 05-07-2025\t 8:30 ",
        "2025/5/7 8:30",
    ]
    invalid = [
        "05-07-25 8:30",
        "05-07-2025 24:00",
        "05-07-2025 8:30:60",
        "ontem",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, datetime(2025, 5, 7, 8, 30)) | dict.fromkeys(
        invalid
    )
    assert_maps(spark, lenient_trip_time, expected)


@pytest.mark.usefixtures("either_sql_mode")
def test_lenient_date_parsing(spark):
    valid = ["2023", "2023-1", " 2023-01-01\t", "2023-1-1T08:00", "2023-01-01 anything"]
    invalid = [
        "2023-02-30",
        "01-01-2023",
        "2023-01 x",
        "12023-01-01",
        "+2023-01-01",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, date(2023, 1, 1)) | dict.fromkeys(invalid)
    assert_maps(spark, loose_date, expected)


def test_durations_ignore_dst_transitions(spark):
    end = trip_time(F.lit("03-10-2024 3:30"))
    expected = {"03-10-2024 1:30": 120, "03-10-2024 2:30": 60, "03-10-2024 4:00": -30}
    assert_maps(spark, lambda text: minutes_between(trip_time(text), end), expected)


@pytest.mark.usefixtures("either_sql_mode")
def test_distances_round_half_away_from_zero(spark):
    valid = {
        **{
            "12.45": "12.5",
            "-12.45": "-12.5",
            "12.449": "12.4",
            ".5": "0.5",
            "7.": "7.0",
        },
        **{
            " +7.2\t": "7.2",
            "1e3": "1000.0",
            "15E-1": "1.5",
            "999999999.94": "999999999.9",
        },
        **{
            "0e99999999999": "0.0",
            "5e-99999999999": "0.0",
            "0e50": "0.0",
            "5e-2000": "0.0",
        },
        "0" * 60 + "1.25" + "0" * 60: "1.3",
    }
    invalid = [
        None,
        "",
        " ",
        "12,5",
        "3 km",
        "NaN",
        "Infinity",
        "999999999.95",
        "1e99999999999",
    ]
    invalid += ["1.2.3", "1 2", "--1", ".", "1e", "1d", "0x10", "١٢", "\x001", "\xa01"]
    expected = {text: Decimal(km) for text, km in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, trip_distance, expected)


def reference_parse_distance(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
        return None
    number = Decimal(text)
    in_range = number.copy_abs() < Decimal("999999999.95")
    return number.quantize(Decimal("0.1"), ROUND_HALF_UP) if in_range else None


@fast_settings
@given(texts=st.lists(st.text("0059945.e-+ ", max_size=7), min_size=150, max_size=150))
def test_distance_parsing_matches_decimal_reference(spark, texts):
    assert_maps(
        spark, trip_distance, {text: reference_parse_distance(text) for text in texts}
    )


def test_lenient_distance_parsing(spark):
    expected = dict.fromkeys(["4,45", " 4.45 km ", "4,5KM", "4.5"], Decimal("4.5"))
    assert_maps(
        spark,
        lenient_trip_distance,
        expected | dict.fromkeys(["1.234,5", "4kmkm", "km"]),
    )


@pytest.mark.usefixtures("either_sql_mode")
def test_mean_is_rounded_to_five_decimals_and_then_to_one(spark):
    cases = {
        ("4999.9", 100_000): Decimal("0.1"),
        ("4999.4", 100_000): Decimal("0.0"),
        ("-4999.5", 100_000): Decimal("-0.1"),
        ("999999999900000000.0", 10**9): Decimal("999999999.9"),
        ("0.0", 0): None,
    }
    df = create_df(
        spark,
        "total DECIMAL(20,1), n BIGINT",
        [(Decimal(total), n) for total, n in cases],
    )
    means = df.select("*", mean_distance(F.col("total"), F.col("n"))).collect()
    assert {(str(total), n): mean for total, n, mean in means} == cases


def test_column_text_folding_matches_unicode_decomposition(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x2FA20)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(characters[start : start + 97])
        for start in range(0, len(characters), 97)
    ]
    assert_maps(spark, folded, {text: fold_text(text) for text in texts})


def test_match_label_ignores_case_accents_and_separators(spark):
    matching = dict.fromkeys(
        ["Reunião", "REUNIAO", "Reunião", "\treu-nião\xa0"], "Reunião"
    )
    non_matching = dict.fromkeys(["Reuniões", "", None])
    assert_maps(
        spark, lambda text: match_label(text, ["Reunião"]), matching | non_matching
    )


def test_fields_must_be_fully_quoted_or_unquoted(spark):
    expected = {
        "a; b ;": ["a", " b ", None],
        '"a;b";"";"say ""hi""";""""': ["a;b", None, 'say "hi"', '"'],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        **dict.fromkeys(['a"b;c', '"a;b', '"a" ;b', '"a"b"']),
    }
    assert_maps(spark, lambda line: F.transform(split_fields(line), unquote), expected)
