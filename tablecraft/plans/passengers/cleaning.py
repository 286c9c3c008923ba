"""Parse passenger IDs and cabins, and impute missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from tablecraft.functions.conditions import any_of
from tablecraft.functions.numbers import sum_columns
from tablecraft.functions.text import parse_digits
from tablecraft.jobs import job
from tablecraft.operators.checks import require_complete
from tablecraft.operators.cleaning import (
    fill_with_group_last,
    split_columns,
    update_where,
)
from tablecraft.operators.columns import (
    BOOLEAN,
    NUMBER,
    TEXT,
    column_kind,
    with_columns_no_pushdown,
)
from tablecraft.operators.filters import delete_where, drop_missing
from tablecraft.operators.stacking import explode_rows
from tablecraft.scratch import materialize, resolve_output_folder
from tablecraft.sources.files import read_csv, write_csv
from tablecraft.sources.tables import read_table

ID, LABEL = "passenger_id", "transported"
SPENDING_COLUMNS = ["room_service", "food_court", "shopping_mall", "spa", "vr_deck"]
ATTRIBUTE_COLUMNS = [
    "group_no",
    "group_position",
    "home_planet",
    "cryo_sleep",
    "deck",
    "cabin_number",
    "cabin_side",
    "destination",
    "age",
    "vip",
    *SPENDING_COLUMNS,
    "total_spending",
]


def filter_training_passengers(passengers: DataFrame) -> DataFrame:
    """Keep the passengers from the training file."""
    return passengers.filter(col("source_file") == "train")


def tidy_passengers(passengers: DataFrame) -> DataFrame:
    """Derive and impute the attribute columns, then drop rows that still have missing values.

    A null ``cryo_sleep`` is set to false if any spending column is nonzero or null. A missing
    ``home_planet`` is filled from the travel group, which is assumed to share one. Training rows
    without a label are also dropped.
    """
    parsed = split_columns(passengers, ID, "_", ["group_no", "group_position"])
    parsed = split_columns(parsed, "cabin", "/", ["deck", "cabin_number", "cabin_side"])
    numeric_cols = {
        name: parse_digits(name)
        for name in ("group_no", "group_position", "cabin_number")
    }
    derived = with_columns_no_pushdown(parsed, numeric_cols).withColumn(
        "total_spending", sum_columns(SPENDING_COLUMNS)
    )

    may_have_spent = any_of(~col(name).eqNullSafe(0) for name in SPENDING_COLUMNS)
    is_assumed_awake = col("cryo_sleep").isNull() & may_have_spent
    cryo_imputed = update_where(derived, is_assumed_awake, "cryo_sleep", False)
    imputed = fill_with_group_last(
        cryo_imputed, ["source_file", "group_no"], "home_planet", [ID], "Unknown"
    )

    is_unlabelled_train = (col("source_file") == "train") & col(LABEL).isNull()
    complete_rows = delete_where(
        drop_missing(imputed, ATTRIBUTE_COLUMNS), is_unlabelled_train
    )
    return complete_rows.select(ID, "source_file", *ATTRIBUTE_COLUMNS, LABEL)


@job
def clean_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean both passenger files and validate that no attribute column has missing values."""
    cleaned = materialize(tidy_passengers(read_table(spark, input_dir, "passengers")))
    require_complete(cleaned, ATTRIBUTE_COLUMNS)
    return cleaned


@job
def csv_schema_inference(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the passengers through CSV and report inferred column types and null counts."""
    path = f"{resolve_output_folder(spark, output_dir)}/raw_passengers"
    write_csv(read_table(spark, input_dir, "passengers"), path)
    loaded = read_csv(spark, path)

    def describe_column(position: int, name: str) -> dict[str, object]:
        kind = column_kind(loaded, name)
        return {
            "column_name": name,
            "column_position": position,
            "inferred_kind": kind if kind in (NUMBER, BOOLEAN) else TEXT,
            "missing_count": count_if(isnull(name)),
        }

    return explode_rows(
        loaded,
        (describe_column(*column) for column in enumerate(loaded.columns, start=1)),
    )
