"""Fill missing addresses, normalize flags and deduplicate the property sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tablecraft.functions.conditions import recode
from tablecraft.functions.text import split_part_from_right, split_first
from tablecraft.jobs import job
from tablecraft.operators.cleaning import fill_with_group_min
from tablecraft.operators.columns import drop_columns, relocate
from tablecraft.operators.filters import keep_missing
from tablecraft.operators.joins import enrich, self_join_on_key, filter_by_ids
from tablecraft.operators.picking import first_row_per_group
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.files import store_table
from tablecraft.sources.tables import read_table

# Deduplication key: of the rows that match on these columns, the one with the lowest id is kept.
SALE_KEY = ["parcel_id", "sale_price", "sale_date", "legal_reference"]

VACANCY_SPELLINGS = {"Y": "Yes", "y": "Yes", "N": "No", "n": "No"}


def clean_sales(sales: DataFrame) -> DataFrame:
    """Fill missing addresses within each parcel, deduplicate, then split addresses into parts.

    Addresses are filled first because a duplicate may be the only row that has the address.
    """
    filled_df = fill_with_group_min(sales, "parcel_id", "property_address")
    street, city = split_first("property_address", ",")
    cleaned_df = first_row_per_group(filled_df, SALE_KEY, ["unique_id"]).withColumns(
        {
            "sale_day": col("sale_date").cast("date"),
            "sold_as_vacant": recode("sold_as_vacant", VACANCY_SPELLINGS),
            "property_street": street,
            "property_city": city,
            "owner_street": split_part_from_right("owner_address", ",", 3),
            "owner_city": split_part_from_right("owner_address", ",", 2),
            "owner_state": split_part_from_right("owner_address", ",", 1),
        }
    )
    cols_to_drop = ["owner_address", "tax_district", "property_address", "sale_date"]
    return drop_columns(
        relocate(cleaned_df, ["sale_day"], after="sale_date"), cols_to_drop
    )


@job
def clean_property_sales(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated sales with addresses filled and split into parts."""
    cleaned_df = clean_sales(read_table(spark, input_dir, "property_sales"))
    return store_table(
        cleaned_df, f"{resolve_output_folder(spark, output_dir)}/clean_sales"
    )


@job
def address_donor_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each sale that has no address with the other sales of the same parcel.

    Intended for manual review. Filling the addresses needs only one address per parcel.
    """
    sales = read_table(spark, input_dir, "property_sales")
    addresses = sales.select("unique_id", "parcel_id", "property_address")
    missing_address_df = keep_missing(addresses, ["property_address"])
    return self_join_on_key(
        missing_address_df, addresses, "parcel_id", "unique_id"
    ).select(
        "unique_id",
        col("unique_id_sibling").alias("sibling_id"),
        "parcel_id",
        col("property_address_sibling").alias("sibling_address"),
    )


@job
def address_repair_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the fill value for each sale with no address, along with its parcel's address counts.

    Unlike :func:`address_donor_pairs`, this returns one row per sale, however many a parcel has.
    """
    sales = read_table(spark, input_dir, "property_sales")
    parcel_addresses = sales.groupBy("parcel_id").agg(
        F.min("property_address").alias("chosen_address"),
        count("property_address").alias("donor_sales"),
        count_distinct("property_address").alias("known_addresses"),
    )
    missing_address_df = keep_missing(sales, ["property_address"]).select(
        "unique_id", "parcel_id"
    )
    return enrich(missing_address_df, parcel_addresses, ["parcel_id"]).fillna(
        0, ["donor_sales", "known_addresses"]
    )


@job
def rows_missing_value(
    spark: SparkSession, input_dir: str, *, column: str = "sale_price"
) -> DataFrame:
    """Return the sales with a missing value in ``column``, for inspection."""
    sales = read_table(spark, input_dir, "property_sales")
    return filter_by_ids(sales, keep_missing(sales, [column]), "unique_id").select(
        "unique_id",
        "parcel_id",
        "property_address",
        "sale_date",
        "legal_reference",
        "owner_name",
        "total_value",
    )
