"""Incrementally upsert sales into a persisted, deduplicated table with addresses filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.jobs import job
from tablecraft.operators.cleaning import (
    fill_from_lookup,
    min_value_by_key,
    update_where,
)
from tablecraft.operators.picking import first_row_per_group
from tablecraft.plans.sales.cleaning import SALE_KEY
from tablecraft.scratch import checkpoint, resolve_output_folder
from tablecraft.sources.history import replace_rows
from tablecraft.sources.keyed_table import KeyedTable
from tablecraft.sources.tables import read_table

ADDRESS_COL = "property_address"

_SALES_SCHEMA = """
    unique_id bigint, parcel_id string, sale_price double, sale_date timestamp_ntz,
    legal_reference string, property_address string, was_filled boolean
"""


class SaleRegister:
    """A persisted sales table and a lookup table of the minimum address seen for each parcel.

    The lookup is stored separately because a deleted duplicate may still supply the fill value.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.sales = KeyedTable(
            spark, f"{path}/sales", _SALES_SCHEMA, ["parcel_id", "unique_id"]
        )
        self.donors = KeyedTable(
            spark,
            f"{path}/donors",
            f"parcel_id string, {ADDRESS_COL} string",
            ["parcel_id"],
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of raw sales, recomputing only the parcels it contains.

        The result is independent of batch boundaries and order. The merge is idempotent, so a
        batch can be replayed after an interruption.
        """
        incoming_df = batch.select("unique_id", *SALE_KEY, ADDRESS_COL)
        parcel_ids = incoming_df.select("parcel_id")
        candidate_addresses = self.donors.read(parcel_ids).unionByName(
            incoming_df.select("parcel_id", ADDRESS_COL)
        )
        address_lookup = self.donors.upsert(
            min_value_by_key(candidate_addresses, "parcel_id", ADDRESS_COL)
        )

        existing_df = checkpoint(self.sales.read(parcel_ids))
        unfilled_df = update_where(
            existing_df, col("was_filled"), ADDRESS_COL, None
        ).drop("was_filled")
        deduped_df = first_row_per_group(
            unfilled_df.unionByName(incoming_df), SALE_KEY, ["unique_id"]
        )
        flagged_df = deduped_df.withColumn("was_filled", col(ADDRESS_COL).isNull())
        filled_df = fill_from_lookup(
            flagged_df, address_lookup, ["parcel_id"], ADDRESS_COL
        )
        updated_df = update_where(
            filled_df, col(ADDRESS_COL).isNull(), "was_filled", False
        )
        replace_rows(self.sales, existing_df, updated_df)


@job
def property_sales_upsert(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the input sales into the register as one batch and return the updated table."""
    register = SaleRegister(
        spark, f"{resolve_output_folder(spark, output_dir)}/sale_register"
    )
    register.merge(read_table(spark, input_dir, "property_sales"))
    return register.sales.read()
