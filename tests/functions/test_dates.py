from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct

from tablecraft.functions import dates
from tests.support import assert_expression_maps, assert_rows

# The session time zone skips this hour when daylight saving time begins.
DST_GAP_TIME = datetime(2021, 3, 14, 2, 30)


def test_parse_date_accepts_only_supported_formats(spark):
    valid_cases = dict.fromkeys(
        ["2024-03-09", "2024-3-9", "3/9/2024", "03/09/2024"], date(2024, 3, 9)
    )
    invalid_inputs = [
        "PERP",
        "",
        " 3/9/2024",
        "3/9/24",
        "2023-02-29",
        "00/00/0000",
        "003/9/2024",
        None,
    ]
    assert_expression_maps(
        spark, dates.parse_date("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_timestamp_preserves_wall_clock_time(spark):
    cases = {
        "3/14/2021 2:30": DST_GAP_TIME,
        "05/12/2015 12:26:09 AM": datetime(2015, 5, 12, 0, 26, 9),
        "05/12/2015 13:26:00 PM": None,
        "5/12/2015 24:00": None,
    }
    assert_expression_maps(
        spark,
        dates.parse_timestamp("x", ["M/d/yyyy h:mm:ss a", "M/d/yyyy H:mm"]),
        cases,
    )


def test_parse_date_rejects_unsupported_format_field(spark):
    with pytest.raises(ValueError, match="MMM"):
        dates.parse_date("x", ["d MMM yyyy"])


def test_day_of_week_styles(spark):
    style_exprs = [
        dates.day_of_week("x", style) for style in ("sunday_one", "monday_zero", "name")
    ]
    cases = {datetime(2024, 1, 7, 23, 59): (1, 6, "Sunday")}
    assert_expression_maps(spark, struct(*style_exprs), cases, "timestamp_ntz")


def test_durations_are_signed_and_days_round_down(table):
    earlier = datetime(2021, 3, 14, 1, 29, 59, 500000)
    timestamp_pairs = [(earlier, DST_GAP_TIME), (DST_GAP_TIME, earlier)]
    df = table(timestamp_pairs, "a timestamp_ntz, b timestamp_ntz")
    assert_rows(
        df.select(dates.duration("a", "b"), dates.days_between("a", "b")),
        [(3600.5, 0), (-3600.5, -1)],
    )


def test_next_day_cutoff_crosses_year_boundary(spark):
    cases = {datetime(2023, 12, 31, 0, 1): "2024-01-01T06:00:00Z"}
    assert_expression_maps(spark, dates.next_day_cutoff("x"), cases, "timestamp_ntz")
