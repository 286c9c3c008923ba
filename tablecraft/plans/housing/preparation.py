"""Split and preprocess the census blocks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tablecraft.features.preprocessing import Preprocessor, reject_unseen_categories
from tablecraft.features.splits import (
    DEFAULT_HOLDOUT_FRACTION,
    SPLIT_COLUMN,
    TEST,
    filter_split,
    stratified_split,
)
from tablecraft.functions.names import col
from tablecraft.functions.numbers import cut, finite
from tablecraft.jobs import job
from tablecraft.operators.aggregates import value_counts
from tablecraft.reporting import log_summary
from tablecraft.sources.tables import read_table

ID, LABEL = "block_id", "median_house_value"
NUMERIC_COLUMNS = [
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
]
HOUSEHOLD_RATIOS = {
    "rooms_per_household": ("total_rooms", "households"),
    "population_per_household": ("population", "households"),
}
ALL_RATIOS = {
    **HOUSEHOLD_RATIOS,
    "bedrooms_per_room": ("total_bedrooms", "total_rooms"),
}

# Bin edges for income bands 1 to 5.
INCOME_BIN_EDGES = (0, 1.5, 3, 4.5, 6, math.inf)
SEED = 42


def filter_labelled_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the blocks with a known house value."""
    return blocks.filter(finite(LABEL).isNotNull())


def split_by_income(blocks: DataFrame, seed: int) -> DataFrame:
    """Split 80/20, stratified by ``income_band`` since income best predicts house value."""
    income_band = cut(
        "median_income", INCOME_BIN_EDGES, range(1, len(INCOME_BIN_EDGES))
    )
    return stratified_split(
        blocks.withColumn("income_band", income_band),
        ID,
        "income_band",
        DEFAULT_HOLDOUT_FRACTION,
        seed,
    )


def build_block_preprocessor(bedrooms_per_room: bool = True) -> Preprocessor:
    """Return an unfitted preprocessor for the census blocks."""
    ratios = ALL_RATIOS if bedrooms_per_room else HOUSEHOLD_RATIOS
    return Preprocessor(NUMERIC_COLUMNS, ["ocean_proximity"], ratios)


@job
def housing_stratified_split(
    spark: SparkSession, input_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Randomly split the blocks 80/20 into train and test sets, stratified by income band."""
    blocks = read_table(spark, input_dir, "housing_blocks").select(ID, "median_income")
    split = split_by_income(blocks, seed).select(ID, "income_band", SPLIT_COLUMN)
    log_summary(
        "Income bands of the test set",
        value_counts(filter_split(split, TEST), "income_band"),
    )
    return split


@job
def housing_prepared_features(
    spark: SparkSession,
    input_dir: str,
    *,
    bedrooms_per_room: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Fit the preprocessor on the labelled blocks and return the features of all blocks.

    If ``strict``, fail when a block has a category that was not seen during fitting.
    """
    blocks = read_table(spark, input_dir, "housing_blocks")
    preprocessor = build_block_preprocessor(bedrooms_per_room).fit(
        filter_labelled_blocks(blocks)
    )
    if strict:
        reject_unseen_categories(preprocessor, blocks)
    prepared = preprocessor.transform(blocks)
    z_score_cols = [name for name in prepared.columns if name.startswith("z_")]
    return prepared.select(
        ID, *z_score_cols, col("ocean_proximity_slot").alias("proximity_slot")
    )
