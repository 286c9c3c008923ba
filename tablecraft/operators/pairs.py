"""Ids for unordered pairs of categories.

With ``n`` sorted categories, a pair's id is computed from the ranks of its two members. An id
lookup therefore needs only the ``n`` ranks, not the ``n(n+1)/2`` rows of the pair dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, least, lit, sequence, when

from tablecraft.functions.names import ColumnLike, col
from tablecraft.functions.numbers import integer_divide
from tablecraft.functions.text import join_labels
from tablecraft.operators.joins import join_roles
from tablecraft.operators.ordering import NumberedTable, number_rows

_RANKS_PER_RUN = 10_000


def rank_categories(df: DataFrame, name: str) -> NumberedTable:
    """Return a column's distinct non-null values as ``label``, with a 1-based rank in ``axis``."""
    labels = (
        df.select(col(name).alias("label"))
        .filter(F.col("label").isNotNull())
        .distinct()
    )
    return number_rows(labels, ["label"], "axis", start=1)


def _pair_id(low: Column, high: Column, category_count: int) -> Column:
    preceding_pairs = integer_divide((low - 1) * (2 * category_count + 2 - low), 2)
    return preceding_pairs + (high - low) + 1


def build_pair_dimension(categories: NumberedTable) -> DataFrame:
    """Build one row per unordered category pair, with its id, ranks and both label orders.

    Pairs are generated from the ranks in bounded batches, which distribute evenly across tasks.
    """
    ranks, category_count = categories
    batch_starts = sequence("axis", lit(category_count), lit(_RANKS_PER_RUN))
    batches = ranks.select(
        F.col("label").alias("x_label"),
        F.col("axis").alias("x_axis"),
        explode(batch_starts).alias("run_start"),
    )
    num_partitions = int(ranks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_end = least(F.col("run_start") + (_RANKS_PER_RUN - 1), lit(category_count))
    pairs = batches.repartition(num_partitions, "x_axis", "run_start").withColumn(
        "y_axis", explode(sequence("run_start", batch_end))
    )
    return join_roles(pairs, ranks, "axis", {"y_axis": "y_{}"}, "inner").select(
        _pair_id(F.col("x_axis"), F.col("y_axis"), category_count).alias("pair_id"),
        "x_label",
        "y_label",
        "x_axis",
        "y_axis",
        join_labels("x_label", "y_label", "/").alias("combo_1"),
        join_labels("y_label", "x_label", "/").alias("combo_2"),
    )


def with_pair_id(
    df: DataFrame, categories: NumberedTable, first: ColumnLike, second: ColumnLike
) -> DataFrame:
    """Add the order-independent ``pair_id`` of two categories, or null if either is unknown."""
    with_labels = df.withColumns({"_first": col(first), "_second": col(second)})
    ranked = join_roles(
        with_labels, categories.rows, "label", {"_first": "_a_{}", "_second": "_b_{}"}
    )
    rank_a = F.col("_a_axis")
    rank_b = F.col("_b_axis")
    pair_id = _pair_id(
        least(rank_a, rank_b), greatest(rank_a, rank_b), categories.row_count
    )
    with_ids = ranked.withColumn(
        "pair_id", when(rank_a.isNotNull() & rank_b.isNotNull(), pair_id)
    )
    return with_ids.drop("_first", "_second", "_a_axis", "_b_axis")
