"""Correlation, encoding, ranking and regression jobs on the raw property sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tablecraft.features.codes import apply_codes, sorted_code_tables
from tablecraft.functions.numbers import nan_to_null
from tablecraft.jobs import job
from tablecraft.models.metrics import regression_errors
from tablecraft.operators.columns import NUMBER, TEXT, columns_matching
from tablecraft.operators.correlation import (
    corr_matrix,
    filter_correlated_pairs,
    fit_trend_line,
)
from tablecraft.operators.ordering import add_surrogate_ids
from tablecraft.operators.profiling import null_profile
from tablecraft.operators.rank_correlation import rank_corr_matrix
from tablecraft.operators.stacking import union_tagged
from tablecraft.reporting import log_summary
from tablecraft.scratch import checkpoint, resolve_output_folder
from tablecraft.sources.files import store_table, write_csv
from tablecraft.sources.tables import read_table

ENCODED_COLUMN_NAMES = {
    "parcel_id": "parcel_code",
    "land_use": "land_use_code",
    "owner_name": "owner_code",
    "tax_district": "district_code",
}


def _get_numeric_columns(sales: DataFrame) -> list[str]:
    return columns_matching(sales, NUMBER, exclude=["unique_id"])


@job
def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute correlations between the numeric sales columns, using pairwise-complete rows."""
    sales = read_table(spark, input_dir, "property_sales")
    return corr_matrix(sales, _get_numeric_columns(sales))


@job
def rank_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rank correlations between the numeric sales columns, robust to price outliers."""
    sales = read_table(spark, input_dir, "property_sales")
    return rank_corr_matrix(sales, _get_numeric_columns(sales))


@job
def correlation_report(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return strongly correlated column pairs, with strings ordinal-encoded in sorted order.

    The full correlation matrices of the numeric columns and the encoded table are written as CSV.
    """
    sales = read_table(spark, input_dir, "property_sales")
    log_summary("Missing values in the sales", null_profile(sales))
    numeric_cols = _get_numeric_columns(sales)
    string_cols = columns_matching(sales, TEXT)
    encoded_df = apply_codes(sales, sorted_code_tables(sales, string_cols))
    matrix = checkpoint(corr_matrix(encoded_df, [*numeric_cols, *string_cols]))

    output_folder = resolve_output_folder(spark, output_dir)
    both_numeric = col("column_a").isin(numeric_cols) & col("column_b").isin(
        numeric_cols
    )
    write_csv(matrix.filter(both_numeric), f"{output_folder}/numeric_correlations")
    write_csv(matrix, f"{output_folder}/coded_correlations")
    return filter_correlated_pairs(matrix, threshold).drop("pair_count")


@job
def sorted_category_codes(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode four string columns of the sales and save the lookup tables."""
    sales = read_table(spark, input_dir, "property_sales").select(
        "unique_id", *ENCODED_COLUMN_NAMES
    )
    code_tables = sorted_code_tables(sales, list(ENCODED_COLUMN_NAMES))
    path = f"{resolve_output_folder(spark, output_dir)}/category_codes"
    store_table(union_tagged(code_tables, "column_name"), path)
    return apply_codes(sales, code_tables).withColumnsRenamed(ENCODED_COLUMN_NAMES)


@job
def price_trend_line(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the least-squares line of sale price against assessed value."""
    return fit_trend_line(
        read_table(spark, input_dir, "property_sales"), "total_value", "sale_price"
    )


@job
def sales_ranked_by_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank sales by price descending, then date ascending, with missing values last."""
    sales = read_table(spark, input_dir, "property_sales")
    price_desc = nan_to_null("sale_price").desc_nulls_last()
    order_by = [price_desc, asc_nulls_last("sale_date"), "unique_id"]
    ranked_df = add_surrogate_ids(
        sales.select("unique_id", "sale_price", "sale_date"), order_by, "sort_position"
    )
    return ranked_df.select("unique_id", "sort_position", "sale_price", "sale_date")


@job
def regression_error(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well assessed values predict sale prices, per land use and overall."""
    sales = read_table(spark, input_dir, "property_sales")
    return regression_errors(
        sales, "sale_price", "total_value", ["land_use"], with_total=True
    )
