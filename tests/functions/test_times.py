from datetime import UTC, date, datetime
from itertools import product

from airside.functions import times
from tests.builders import evaluate

VALID_TIMESTAMPS = {
    "2025-11-18T07:05:59.999+01:00": datetime(2025, 11, 18, 6, 5, 59, 999000, UTC),
    "2025-11-18T07:05:30Z": datetime(2025, 11, 18, 7, 5, 30, 0, UTC),
    "2025-11-18T07:05:30": datetime(2025, 11, 18, 7, 5, 30, 0, UTC),
    "2026-01-01T00:10:00.5+05:45": datetime(2025, 12, 31, 18, 25, 0, 500000, UTC),
    "2025-11-18T23:45:00-00:30": datetime(2025, 11, 19, 0, 15, 0, 0, UTC),
    "2024-02-29T12:00:00.123456789Z": datetime(2024, 2, 29, 12, 0, 0, 123456, UTC),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    # This wall-clock time falls in the session time zone's DST gap.
    "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30, 0, 0, UTC),
}

INVALID_TIMESTAMPS = (
    None,
    "",
    "N/A",
    "now",
    "2025",
    "2025-11-18",
    "2025-11-18T07:05",
    "2025-11-18 07:05:30",
    "2025-02-29T07:05:30Z",
    "2025-13-01T07:05:30Z",
    "2025-11-18T24:00:00Z",
    "2025-11-18T07:60:00Z",
    "2025-11-18T07:05:60Z",
    "2025-11-18T07:05:30.Z",
    "2025-11-18T07:05:30+25:00",
    "2025-11-18T07:05:30 Europe/Paris",
    " 2025-11-18T07:05:30Z",
    "2025-11-18T07:05:30Z\n",
)


def test_iso_instant_preserves_precision_across_offsets(spark):
    assert evaluate(spark, times.iso_instant, VALID_TIMESTAMPS) == VALID_TIMESTAMPS


def test_timestamps_are_truncated_to_utc_minute(spark):
    expected = {
        text: f"{instant:%Y-%m-%d %H:%M}" for text, instant in VALID_TIMESTAMPS.items()
    }

    def format_directly(text):
        return times.format_minute(times.iso_minute(text))

    def format_via_instant(text):
        return times.format_minute(times.utc_minute(times.iso_instant(text)))

    assert evaluate(spark, format_directly, VALID_TIMESTAMPS) == expected
    assert evaluate(spark, format_via_instant, VALID_TIMESTAMPS) == expected


def test_iso_minute_text_matches_parser_across_dates_and_offsets(spark):
    date_parts = product((0, 1900, 2024, 9999), range(14), range(33))
    time_parts = product(range(25), "+-", range(20), ("00", "30"))
    texts = [
        *VALID_TIMESTAMPS,
        *INVALID_TIMESTAMPS,
        *(
            f"{year:04}-{month:02}-{day:02}T12:59:59.9+01:00"
            for year, month, day in date_parts
        ),
        *(
            f"2025-12-31T{hour:02}:05:00{sign}{tz_hour:02}:{tz_minute}"
            for hour, sign, tz_hour, tz_minute in time_parts
        ),
        *(
            f"2025-11-18T07:{suffix}"
            for suffix in ("60:00+01:00", "05:60+01:00", "05:00+01:00\n")
        ),
    ]

    expected = evaluate(
        spark, lambda text: times.format_minute(times.iso_minute(text)), texts
    )

    assert evaluate(spark, times.iso_minute_text, texts) == expected


def test_utc_date_ignores_session_time_zone(spark):
    dates = evaluate(
        spark, lambda text: times.utc_date(times.iso_instant(text)), VALID_TIMESTAMPS
    )

    assert dates == {text: instant.date() for text, instant in VALID_TIMESTAMPS.items()}


def test_invalid_timestamps_parse_to_null(spark):
    assert evaluate(spark, times.iso_instant, INVALID_TIMESTAMPS) == dict.fromkeys(
        INVALID_TIMESTAMPS
    )
    assert evaluate(spark, times.iso_minute, INVALID_TIMESTAMPS) == dict.fromkeys(
        INVALID_TIMESTAMPS
    )


def test_is_iso_time_matches_parser(spark):
    expected = dict.fromkeys(VALID_TIMESTAMPS, True) | dict.fromkeys(
        INVALID_TIMESTAMPS, False
    )

    assert evaluate(spark, times.is_iso_time, expected) == expected


def test_minutes_between_ignores_dst_and_returns_null_on_overflow(spark):
    expected = {
        ("2025-11-02 00:30", "2025-11-02 03:30"): 180,
        ("2025-11-18 00:10", "2025-11-17 23:50"): -20,
        ("0001-01-01 00:00", "9999-12-31 23:59"): None,
        (None, "2025-11-18 00:10"): None,
    }

    assert (
        evaluate(spark, times.minutes_between, expected, "string", "string") == expected
    )


def test_valid_date_rejects_nonexistent_and_malformed_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            (None, "", "2025-02-29", "2025-1-5", "2025", "2025-11-18T", "2025-11-18 ")
        ),
    }

    assert evaluate(spark, times.valid_date, expected) == expected


def test_weeks_start_on_monday(spark):
    expected = {
        (date(2025, 12, 28),): date(2025, 12, 22),
        (date(2025, 12, 29),): date(2025, 12, 29),
        (date(2026, 1, 1),): date(2025, 12, 29),
    }

    assert evaluate(spark, times.week_start, expected, "date") == expected


def test_clock_minute_requires_hh_mm_ss_format(spark):
    expected = {
        "00:00:00": "00:00",
        "23:59:59": "23:59",
        **dict.fromkeys((None, "", "24:00:00", "7:05:00", "07:05", "07:05:00.000")),
    }

    assert evaluate(spark, times.clock_minute, expected) == expected
