"""Exterior and interior colors as an unordered pair, for a triangular chart of combinations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from tablecraft.functions.text import contains_any, join_labels, replace_text
from tablecraft.jobs import DEFAULT_RUN_DAY, job
from tablecraft.operators.pairs import (
    build_pair_dimension,
    rank_categories,
    with_pair_id,
)
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.files import write_dated_snapshot
from tablecraft.sources.tables import read_table

# UTF-8 symbols incorrectly decoded as Windows-1252, and keywords that identify a model variant.
MOJIBAKE_REPLACEMENTS = {"â„¢": "(TM)", "Â®": "(R)"}
VARIANT_WORDS = ("Mega ", "Primal ")


@job
def color_pair_dimension(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Export a dimension table with the ID and chart axes of each pair of exterior colors."""
    colors = rank_categories(
        read_table(spark, input_dir, "car_listings"), "exterior_color"
    )
    dimension = build_pair_dimension(colors)
    write_dated_snapshot(
        dimension, f"{resolve_output_folder(spark, output_dir)}/color_pairs", run_day
    )
    return dimension


@job
def listings_with_color_pairs(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Export each listing with a cleaned model name, a variant flag and its color pair ID.

    A car with a null interior color is treated as having its exterior color throughout.
    """
    listings = read_table(spark, input_dir, "car_listings")
    exterior = col("exterior_color")
    interior = col("interior_color")
    colors = rank_categories(listings, "exterior_color")
    enriched = with_pair_id(
        listings, colors, exterior, coalesce(interior, exterior)
    ).select(
        "listing_id",
        replace_text("model_name", MOJIBAKE_REPLACEMENTS).alias("model_name"),
        contains_any("model_name", VARIANT_WORDS).alias("is_variant"),
        exterior.alias("first_color"),
        coalesce(nullif(interior, exterior), lit("None")).alias("second_color"),
        join_labels(exterior, interior, "/").alias("color_combo"),
        "pair_id",
    )
    write_dated_snapshot(
        enriched, f"{resolve_output_folder(spark, output_dir)}/listing_colors", run_day
    )
    return enriched
