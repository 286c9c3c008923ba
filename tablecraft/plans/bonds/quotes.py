"""Load, profile and clean the training and test quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.functions.conditions import is_true, lookup
from tablecraft.functions.dates import date_parts, days_between
from tablecraft.functions.numbers import nan_to_null
from tablecraft.functions.text import join_labels
from tablecraft.jobs import job
from tablecraft.operators.charts import box_plot_stats
from tablecraft.operators.cleaning import fill_nulls, nans_to_nulls, normalize_dates
from tablecraft.operators.filters import drop_missing, split_by_value
from tablecraft.operators.profiling import profile_table
from tablecraft.operators.quantiles import column_medians
from tablecraft.reporting import log_summary
from tablecraft.scratch import materialize, resolve_output_folder
from tablecraft.sources.files import DataFile, load_train_test
from tablecraft.sources.tables import read_table

ID = "quote_id"
RAW_LABEL = "base_level"
LABEL = "y"
DATE_COLUMNS = [
    "close_date",
    "mturty_date",
    "next_inc_date",
    "dated_date",
    "prev_inc_date",
    "last_inc_date",
]
CATEGORICAL_COLUMNS = ["issuer", "sector", "rating"]
FLAG_COLUMNS = ["is_callable", "is_putable"]
NUMERIC_COLUMNS = ["coupon", "pay_frequency", "prc"]

FLAG_VALUES = {"Y": 1, "N": 0}
PAR_PRICE = 100


def is_training_quote() -> Column:
    """Return whether a quote is a labeled training row. A level of zero means a missing label."""
    return (col("source_file") == "train") & is_true(nan_to_null(RAW_LABEL) != 0)


def filter_usable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the labeled training quotes and all test quotes."""
    return quotes.filter(is_training_quote() | (col("source_file") == "test"))


def derive_features(quotes: DataFrame) -> DataFrame:
    """Parse dates and derive tenor and distance from par for usable quotes with a maturity date."""
    parsed = drop_missing(
        normalize_dates(filter_usable_quotes(quotes), DATE_COLUMNS), ["mturty_date"]
    )
    maturity_parts = date_parts("mturty_date", "mturty_", ["month", "year"])
    features = parsed.withColumns(
        {
            **{flag: lookup(flag, FLAG_VALUES) for flag in FLAG_COLUMNS},
            "days_to_maturity": days_between("close_date", "mturty_date"),
            "days_to_next_income": days_between("close_date", "next_inc_date"),
            **maturity_parts,
            "mturty_month_year": join_labels(*maturity_parts.values(), separator="_"),
            "distance_from_par": col("prc") - PAR_PRICE,
            LABEL: col(RAW_LABEL),
        }
    )
    return features.drop("next_refix_date", RAW_LABEL)


@job
def bond_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean training and test quotes together, logging a data profile before and after."""
    quotes = read_table(spark, input_dir, "bond_quotes")
    features = materialize(derive_features(quotes))
    log_summary("Quotes before cleaning", profile_table(quotes.drop(ID)))
    log_summary("Quotes after cleaning", profile_table(features.drop(ID)))
    return features


@job
def load_train_test_pair(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    train_format: str = "csv",
    test_format: str = "json",
) -> DataFrame:
    """Write the quotes to a training file and an unlabeled test file, then reload and union them."""
    quotes = read_table(spark, input_dir, "bond_quotes")
    splits = split_by_value(quotes, "source_file", ["train", "test"])
    train = splits["train"].drop("source_file")
    test = splits["test"].drop("source_file", RAW_LABEL)
    folder = resolve_output_folder(spark, output_dir)
    train_file = DataFile(f"{folder}/train_quotes", train_format, train.schema)
    test_file = DataFile(f"{folder}/test_quotes", test_format, test.schema)
    train_file.write(train)
    test_file.write(test)
    combined = load_train_test(spark, train_file, test_file, origin="dataset")
    return combined.select(
        ID, "dataset", *test.drop(ID).columns, col(RAW_LABEL).alias(LABEL)
    )


@job
def impute_bond_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute numeric features with exact medians and string features with the text ``"None"``.

    The label is not imputed.
    """
    quotes = nans_to_nulls(read_table(spark, input_dir, "bond_quotes"), NUMERIC_COLUMNS)
    medians = column_medians(quotes, {name: col(name) for name in NUMERIC_COLUMNS})
    imputed = fill_nulls(
        quotes, dict.fromkeys([*CATEGORICAL_COLUMNS, *FLAG_COLUMNS], "None") | medians
    )
    return imputed.select(
        ID, *CATEGORICAL_COLUMNS, *FLAG_COLUMNS, *NUMERIC_COLUMNS, RAW_LABEL
    )


@job
def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the raw quotes except the ID, which would mask duplicate rows."""
    return profile_table(read_table(spark, input_dir, "bond_quotes").drop(ID))


@job
def box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for the bond level: exact quartiles, whiskers and outliers."""
    return box_plot_stats(read_table(spark, input_dir, "bond_quotes"), RAW_LABEL)
