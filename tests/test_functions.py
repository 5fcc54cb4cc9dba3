"""Tests for text, time and score column expressions."""

from datetime import date, timedelta
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.building import at, create_df
from tests.comparing import collect_column
from threadmood.functions import numbers, scores, text, times
from threadmood.schemas import DOUBLE, STRING, TIMESTAMP, build_schema


@pytest.fixture
def check(spark):
    """Assert that an expression over one column maps each input to its expected value."""

    def assert_expression(expression, data_type, cases):
        df = create_df(
            spark,
            build_schema(value=data_type),
            [{"value": value} for value, _ in cases],
        )
        actual = collect_column(
            df.select(expression(F.col("value")).alias("found")), "found"
        )
        assert actual == [expected for _, expected in cases]

    return assert_expression


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_combine_text_only_replaces_line_feeds_and_trims(check):
    cases = [
        ("b\nc\u00a0", "a b c"),
        (" ", "a"),
        (None, "a"),
        ("b\t \r\nc\x1f", "a b\t \r c"),
    ]
    check(lambda body: text.combine_text(F.lit("\ta"), body), STRING, cases)


def test_words_extracts_tokens_of_letters_and_ascii_apostrophes(check):
    cases = [
        ("Don't STOP, don’t!", ["don't", "stop", "don", "t"]),
        ("CAFÉ cafe\u0301 x1y_z", ["café", "cafe", "x", "y", "z"]),
        ("İyi ΟΔΟΣ.Α", ["İyi".lower(), "οδος", "α"]),
        ("?! 🙂", []),
        (None, []),
    ]
    check(text.words, STRING, cases)


def test_emotion_boundary_values_map_to_stronger_class(check):
    cases = [
        (0.9, "Very Positive"),
        (0.5, "Positive"),
        (0.49, "Neutral"),
        (-0.5, "Negative"),
    ]
    cases += [(-0.9, "Very Negative"), (None, "Neutral"), (nan, "Neutral")]
    check(scores.emotion, DOUBLE, cases)


def test_only_exact_negative_label_negates_confidence(check):
    cases = [("NEGATIVE", -0.75), ("negative", 0.75), (" NEGATIVE", 0.75), (None, 0.75)]
    check(lambda label: scores.signed_confidence(label, F.lit(0.75)), STRING, cases)


def test_score_bins_cover_inclusive_range(check):
    cases = [(-1.0, -16), (-0.01, -1), (0.0, 0), (1.0, 15), (1.01, None), (None, None)]
    check(lambda score: scores.score_bin(score, 16), DOUBLE, cases)


def test_non_finite_numbers_become_null(check):
    check(
        numbers.finite, DOUBLE, [(nan, None), (inf, None), (-inf, None), (-2.5, -2.5)]
    )


def test_parse_double_accepts_only_finite_decimal_or_scientific_notation(check):
    invalid = [
        (value, None) for value in ("", "nan", "Infinity", "1e999", "1d", "0x1p3")
    ]
    check(
        numbers.parse_double,
        STRING,
        [("1e-3", 0.001), ("-.5", -0.5), ("7", 7.0), *invalid],
    )


@pytest.mark.parametrize(
    ("written", "seconds"),
    [("H", 3600), ("15min", 900), ("5 hours", 18_000), ("D", 86_400)],
)
def test_parses_bucket_width_formats(written, seconds):
    assert times.as_width(written) == timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "width", ["1 month", "M", "W", "0h", "", timedelta(milliseconds=1500)]
)
def test_rejects_calendar_and_invalid_bucket_widths(width):
    with pytest.raises(ValueError, match="Bucket width"):
        times.as_width(width)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_expressions_ignore_session_timezone(check, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    # 02:30 on this Sunday falls in New York's daylight saving time gap.
    sunday = at("2024-03-10 02:30:05")
    before_epoch = at("1969-12-31 23:59:59")
    check(
        times.utc_day,
        TIMESTAMP,
        [(sunday, sunday.date()), (before_epoch, before_epoch.date())],
    )
    check(times.utc_hour, TIMESTAMP, [(sunday, 2), (before_epoch, 23)])
    check(times.utc_week, TIMESTAMP, [(sunday, date(2024, 3, 4))])
    check(
        times.format_time,
        TIMESTAMP,
        [(time, str(time)) for time in (sunday, before_epoch)],
    )
    invalid = [
        (value, None)
        for value in ("2024-02-30 10:00:00", "2024-1-1 0:00:00", "2024-01-01")
    ]
    check(times.parse_time, STRING, [(str(sunday), sunday), *invalid])


def test_buckets_align_to_epoch_when_width_does_not_divide_a_day(check):
    boundary = at("1970-01-02 01:00")
    after = boundary + timedelta(microseconds=1)
    check(
        lambda t: times.floor_time(t, "5h"),
        TIMESTAMP,
        [(boundary, boundary), (after, boundary)],
    )
    cases = [(boundary, boundary), (after, at("1970-01-02 06:00"))]
    check(lambda t: times.ceil_time(t, "5h"), TIMESTAMP, cases)


def test_date_only_end_bound_is_treated_as_midnight(check):
    cases = [
        (at("2024-01-02 00:00:00"), True),
        (at("2024-01-02 00:00:01"), False),
        (None, False),
    ]
    check(
        lambda time: times.in_time_range(time, None, date(2024, 1, 2)), TIMESTAMP, cases
    )
