"""Tests for the monthly trip export, as read by consumers that do not use this library."""

from datetime import datetime, timedelta

import pytest

from tablecraft.errors import DataQualityError
from tablecraft.plans.trips.publishing import publish_trip_months
from tablecraft.sources import versions
from tests.support import assert_matches_sql, assert_rows, make_raw_table, read_export

COORDINATES = dict.fromkeys(["start_lat", "start_lng", "end_lat", "end_lng"], 1.0)


def make_trip(month, day, station="A", seconds=60):
    start = datetime(2021, month, day)
    timestamps = dict(started_at=start, ended_at=start + timedelta(seconds=seconds))
    return dict(ride_id=day, start_station_name=station, **timestamps, **COORDINATES)


@pytest.fixture
def publish(spark, tmp_path):
    def run(*trips, land=True):
        if land:
            trips_df = make_raw_table(spark, "bike_trips", trips).fillna("x")
            trips_df.coalesce(1).write.parquet(
                f"{tmp_path}/bike_trips.parquet", "append"
            )
        return publish_trip_months(spark, str(tmp_path), output_dir=str(tmp_path))

    return run


def test_writes_only_months_with_new_trips_and_preserves_strings(publish, tmp_path):
    assert_rows(publish(), [])
    first_run_df = publish(
        make_trip(1, 5),
        make_trip(1, 5),
        make_trip(2, 9, "NA"),
        make_trip(2, 3, ""),
        make_trip(2, 4, 'a\n"b'),
    )
    second_run_df = publish(
        make_trip(1, 6, seconds=0), make_trip(2, 5), make_trip(3, 1, seconds=7)
    )
    assert_rows(
        first_run_df,
        [(2, "2021-01", "added", 2, 120.0, 1), (2, "2021-02", "added", 3, 180.0, 1)],
    )
    assert_rows(
        second_run_df,
        [
            (3, "2021-01", "kept", 2, 120.0, 1),
            (3, "2021-02", "replaced", 4, 240.0, 2),
            (3, "2021-03", "added", 1, 7.0, 1),
        ],
    )
    assert_rows(publish().select("run_no", "change_kind"), [(4, "kept")] * 3)
    exported_pdf = read_export(tmp_path / "published_trips", keep_default_na=False)
    assert exported_pdf.start_station_name.tolist() == [
        "A",
        "A",
        "",
        'a\n"b',
        "A",
        "NA",
        "A",
    ]
    assert (
        exported_pdf.shape[1] == 15
        and len(list(tmp_path.rglob("start_month=2021-01"))) == 1
    )


def test_interrupted_or_repeated_run_does_not_lose_or_duplicate_rows(
    publish, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    publish(make_trip(1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "write_text", raise_interrupted)
        publish(make_trip(1, 2))
    assert read_export(tmp_path / "published_trips").ride_id.tolist() == [1]
    for _ in range(2):
        assert_rows(publish(land=False), [(2, "2021-01", "replaced", 2, 120.0, 1)])
        assert read_export(tmp_path / "published_trips").ride_id.tolist() == [1, 2]

    next(tmp_path.glob("bike_trips.parquet/*.parquet")).touch()
    with pytest.raises(DataQualityError, match="changed since they were published"):
        publish(land=False)


def test_single_run_publishes_all_cleaned_trips(spark, sample_dir):
    monthly_df = publish_trip_months(spark, sample_dir).drop("run_no", "change_kind")
    assert_matches_sql(monthly_df, "trip_month_figures", sample_dir)
