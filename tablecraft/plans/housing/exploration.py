"""Chart data and correlations for exploratory analysis of the census blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tablecraft.features.preprocessing import RatioTransformer
from tablecraft.functions.numbers import finite
from tablecraft.jobs import job
from tablecraft.operators.charts import (
    aggregate_grid_cells,
    histogram,
    count_scatter_cells,
)
from tablecraft.operators.correlation import corr_with_target, rank_correlations
from tablecraft.plans.housing.preparation import ALL_RATIOS, LABEL, NUMERIC_COLUMNS
from tablecraft.sources.tables import read_table

SCATTER_COLUMNS = [LABEL, "median_income", "total_rooms", "housing_median_age"]


@job
def histograms(spark: SparkSession, input_dir: str, *, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of each numeric feature and the house value."""
    return histogram(
        read_table(spark, input_dir, "housing_blocks"), [*NUMERIC_COLUMNS, LABEL], bins
    )


@job
def density_grid(spark: SparkSession, input_dir: str, *, bins: int = 100) -> DataFrame:
    """Aggregate block count, population and mean house value on a longitude/latitude grid."""
    return aggregate_grid_cells(
        read_table(spark, input_dir, "housing_blocks"),
        "longitude",
        "latitude",
        bins,
        count("*").alias("block_count"),
        F.sum(finite("population")).alias("total_population"),
        avg(finite(LABEL)).alias("mean_house_value"),
    )


@job
def scatter_matrix(spark: SparkSession, input_dir: str, *, bins: int = 20) -> DataFrame:
    """Count the blocks per grid cell for each pair of ``SCATTER_COLUMNS``."""
    return count_scatter_cells(
        read_table(spark, input_dir, "housing_blocks"), SCATTER_COLUMNS, bins
    )


@job
def housing_target_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the numeric and ratio features by signed correlation with the house value."""
    blocks = RatioTransformer(ALL_RATIOS).transform(
        read_table(spark, input_dir, "housing_blocks")
    )
    correlations = corr_with_target(blocks, [*NUMERIC_COLUMNS, *ALL_RATIOS], LABEL)
    return rank_correlations(correlations, "correlation_rank")
