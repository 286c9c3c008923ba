"""Generate corrupted copies of the sample tables for testing. All corruption is synthetic."""

from __future__ import annotations

import random
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq


class TableConstraints(NamedTuple):
    """A table's unique key, non-null columns, and columns to skew.

    In each ``hot`` column, a single value is assigned to a third of the rows.
    """

    unique: str | None
    filled: tuple[str, ...] = ()
    hot: tuple[str, ...] = ()


TABLE_CONSTRAINTS = {
    "bike_trips": TableConstraints(
        None, ("ride_id",), ("start_station_name", "end_station_name")
    ),
    "shots": TableConstraints(
        "shot_id",
        (
            "season",
            "is_playoff_game",
            "game_no",
            "home_team_code",
            "away_team_code",
            "goal",
        ),
        ("goalie_id_for_shot",),
    ),
    "team_games": TableConstraints(
        "row_id",
        (
            "game_code",
            "season",
            "playoff_game",
            "game_date",
            "team",
            "home_or_away",
            "situation",
        ),
        ("x_goals_percentage",),
    ),
    "feed_responses": TableConstraints(
        "response_id", ("feed", "request_key", "fetched_at")
    ),
    "outbreak_days": TableConstraints(
        None, ("location_name", "report_date", "sheet"), ("location_name",)
    ),
    "property_sales": TableConstraints(
        "unique_id", hot=("parcel_id", "sale_price", "owner_name")
    ),
    "crime_reports": TableConstraints(None, ("file_number",)),
    "crime_incidents": TableConstraints(
        None, ("incident_number", "file_year"), ("incident_number",)
    ),
    "bond_quotes": TableConstraints("quote_id", ("source_file",), ("issuer", "prc")),
    "housing_blocks": TableConstraints("block_id", hot=("median_income",)),
    "car_listings": TableConstraints("listing_id", hot=("exterior_color",)),
    "passengers": TableConstraints("passenger_id", ("source_file",)),
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "a,b",
    'say "hi", \\ then\nleave, now',
    "é/ü/𝔘",
    "ｚ",
    "12\n",
    ",,,",
]
CORRUPTED_FRACTION = 0.03
DUPLICATE_FRACTION = 0.05


def write_corrupted_copy(source_dir: str, output_dir: Path) -> str:
    """Copy every raw table, injecting nulls, NaNs, edge-case strings, duplicates and key skew."""
    rng = random.Random(7)
    for name, constraints in TABLE_CONSTRAINTS.items():
        source = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = source.to_pylist()
        for field in source.schema:
            _corrupt_column(rows, field, constraints, rng)
        rows += _generate_duplicates(rows, constraints, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _corrupt_column(
    rows: list[dict], field: pa.Field, constraints: TableConstraints, rng: random.Random
) -> None:
    name = field.name
    if name in constraints.hot:
        hot_value = next(row[name] for row in rows if row[name])
        for row in rng.sample(rows, len(rows) // 3):
            row[name] = hot_value
    if name != constraints.unique and name not in constraints.filled:
        edge_cases = {
            pa.string(): EDGE_CASE_STRINGS,
            pa.float64(): [float("nan"), 0.0],
        }.get(field.type, [None])
        for row in rng.sample(rows, int(len(rows) * CORRUPTED_FRACTION)):
            row[name] = rng.choice([None, rng.choice(edge_cases)])


def _generate_duplicates(
    rows: list[dict], constraints: TableConstraints, rng: random.Random
) -> list[dict]:
    duplicates = [
        dict(row) for row in rng.sample(rows, int(len(rows) * DUPLICATE_FRACTION))
    ]
    for duplicate in duplicates if constraints.unique else []:
        original_key = duplicate[constraints.unique]
        duplicate[constraints.unique] = (
            original_key + "9" if isinstance(original_key, str) else -original_key - 1
        )
    return duplicates
