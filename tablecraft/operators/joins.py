"""Skew-resistant joins for tables with hot keys.

Join keys are a list of shared column names, or a mapping from left names to right names.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablecraft.functions.conditions import all_of
from tablecraft.functions.names import ColumnLike, col, cols
from tablecraft.operators.columns import add_suffix
from tablecraft.operators.picking import last_row_per_group
from tablecraft.operators.stacking import union_tagged
from tablecraft.scratch import checkpoint, fits_broadcast, materialize
from tablecraft.session import get_shuffle_partitions

JoinKeys = Sequence[str] | Mapping[str, str]

PAIRS_PER_TASK = 1_000_000


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, null_safe: bool = False
) -> DataFrame:
    """Join two tables, preserving the left column order and dropping the right join keys."""
    key_aliases = {
        name: f"_key_{index}"
        for index, name in enumerate(_normalize_join_keys(on).values())
    }
    condition = all_of(
        (
            col(left_key).eqNullSafe(col(key_aliases[right_key]))
            if null_safe
            else col(left_key) == col(key_aliases[right_key])
        )
        for left_key, right_key in _normalize_join_keys(on).items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _add_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    on: JoinKeys,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add a salt column ``_lane`` in ``[0, _lanes)``, where ``_lanes`` is 1 unless the key is hot."""
    joined = _join(df, hot_keys, on, "left", null_safe=True)
    return joined.withColumn("_lane", salt_fn(coalesce("_lanes", lit(1)))).drop(
        "_lanes"
    )


def _explode_salts(lanes: Column) -> Column:
    return explode(sequence(lit(0), lanes - 1))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    null_safe: bool = False,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized lookup table with one or a few rows per key to a possibly skewed table.

    A small lookup table is broadcast, so ``df`` is never shuffled. Otherwise the keys of ``df``
    are counted. Any key large enough to fill several tasks, including null, is salted into that
    many buckets, and its lookup rows are replicated to each. When chaining lookups, pass the
    original table as ``count_in`` so that counting keys does not recompute the earlier joins.
    """
    if fits_broadcast(lookup):
        return _join(df, lookup, on, how, null_safe)
    keys = _normalize_join_keys(on)
    count_source = df if count_in is None else count_in
    key_counts = count_source.groupBy(cols(keys)).agg(count("*").alias("_rows"))
    rows_per_task = key_counts.agg(
        ceil(F.sum("_rows") / get_shuffle_partitions(df.sparkSession))
    ).scalar()
    num_salts = floor(F.col("_rows") / rows_per_task).alias("_lanes")
    # Safe to broadcast: there cannot be more hot keys than shuffle partitions.
    hot_keys = broadcast(
        materialize(key_counts.select(*cols(keys), num_salts).filter("_lanes > 1"))
    )
    salted = _add_salt(
        df, hot_keys, list(keys), lambda lanes: spark_partition_id() % lanes
    )
    replicated = _add_salt(
        lookup,
        hot_keys,
        {right_key: left_key for left_key, right_key in keys.items()},
        _explode_salts,
    )
    return _join(salted, replicated, {**keys, "_lane": "_lane"}, how, null_safe).drop(
        "_lane"
    )


def enrich(
    df: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Materialize a derived table so its size is known, then join it with :func:`join_lookup`."""
    return join_lookup(df, materialize(dimension), on, how, null_safe)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: ColumnLike, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, avoiding a window's single task per group.

    Rows are salted by a hash of ``salt_by``, which should vary within a group. Aggregates are
    partially computed before the shuffle, then replicated only to the salts the group uses.
    """
    salt = pmod(xxhash64(col(salt_by)), get_shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_lane", salt)
    aggregated = salted.groupBy(cols(keys)).agg(
        collect_set("_lane").alias("_lane"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    replicated = aggregated.withColumn("_lane", explode("_lane"))
    return _join(salted, replicated, [*keys, "_lane"], "inner", null_safe=True).drop(
        "_lane"
    )


def _distinct_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    return df.select(cols(_normalize_join_keys(on).values())).distinct()


def join_semi(
    df: DataFrame, other: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Keep the rows whose join key exists in ``other``."""
    return enrich(df, _distinct_keys(other, on), on, "left_semi", null_safe)


def join_anti(
    df: DataFrame, other: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Keep the rows whose join key does not exist in ``other``."""
    return enrich(df, _distinct_keys(other, on), on, "left_anti", null_safe)


def flag_matches(df: DataFrame, other: DataFrame, on: JoinKeys, name: str) -> DataFrame:
    """Add a boolean column indicating whether the row's join key exists in ``other``."""
    flags = _distinct_keys(other, on).withColumn(name, lit(True))
    return enrich(df, flags, on).withColumn(name, col(name).isNotNull())


def filter_by_ids(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Keep the rows whose unique id is in ``ids``. Unknown and duplicate ids are ignored."""
    return _join(df, _distinct_keys(ids, [id_column]), [id_column], "left_semi")


def join_roles(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join a role-playing dimension once per role, such as the start and the end of a trip.

    ``roles`` maps each foreign key of ``df`` to a template for the joined column names, like
    ``"start_{}"``. The dimension is materialized once and joined as in :func:`enrich`.
    """
    lookup, joined = materialize(dimension), df
    for foreign_key, template in roles.items():
        renames = {
            name: template.format(name) for name in lookup.columns if name != key
        }
        joined = join_lookup(
            joined,
            lookup.withColumnsRenamed(renames),
            {foreign_key: key},
            how,
            count_in=df,
        )
    return joined


def join_latest(
    df: DataFrame,
    history: DataFrame,
    key: str,
    roles: Mapping[str, str],
    order_by: Sequence[ColumnLike],
) -> DataFrame:
    """Join the latest history record for each role, dropping unmatched rows."""
    return join_roles(
        df, last_row_per_group(history, [key], order_by), key, roles, "inner"
    )


def pivot_sides(
    df: DataFrame, key: str, side: str, suffixes: Mapping[str, str], order_by: str
) -> DataFrame:
    """Pivot the sides of each key, such as a game's home and away rows, into one wide row.

    Keys missing a side are dropped, and duplicates of a side resolve to the first by ``order_by``.
    This is a single aggregation, so the input is read once and duplicates cannot fan out.
    """
    value_columns = [name for name in df.columns if name not in (key, side)]
    first_rows = [
        min_by(
            struct(*cols(value_columns)), when(col(side) == value, col(order_by))
        ).alias(suffix)
        for value, suffix in suffixes.items()
    ]
    pivoted = df.groupBy(col(key)).agg(*first_rows)
    return pivoted.filter(
        all_of(col(suffix).isNotNull() for suffix in suffixes.values())
    ).select(
        col(key),
        *(
            col(suffix)[name].alias(name + suffix)
            for suffix in suffixes.values()
            for name in value_columns
        ),
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner-join two tables that may both contain duplicate keys.

    Such keys skew the join's output rather than its input, which adaptive query execution cannot
    detect. Keys that produce more than ``pairs_per_task`` rows are therefore salted: their left
    rows are distributed across salts, and their right rows are replicated to every salt.
    """
    keys = union_tagged(
        {True: left.select(cols(on)), False: right.select(cols(on))}, "_is_left"
    )
    left_count = count_if("_is_left")
    right_count = count_if(~F.col("_is_left"))
    num_salts = least(
        ceil(left_count.cast("double") * right_count / pairs_per_task), left_count
    )
    hot_keys = materialize(
        keys.groupBy(cols(on)).agg(num_salts.alias("_lanes")).filter("_lanes > 1")
    )
    if hot_keys.isEmpty():
        return _join(left, right, on, "inner")

    # Salting by row id also spreads identical rows. Checkpoint to keep salts stable across retries.
    row_id_hash = xxhash64(monotonically_increasing_id())
    salted = checkpoint(
        _add_salt(left, hot_keys, on, lambda lanes: pmod(row_id_hash, lanes))
    )
    replicated = _add_salt(right, hot_keys, on, _explode_salts)
    # An explicit partition count stops AQE from coalescing the small salted partitions.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_keys = [*on, "_lane"]
    repartitioned = (
        side.repartition(num_partitions, *cols(salted_keys))
        for side in (salted, replicated)
    )
    return _join(*repartitioned, salted_keys, "inner").drop("_lane")


def self_join_on_key(
    subset: DataFrame,
    table: DataFrame,
    key: str,
    id_column: str,
    suffix: str = "_sibling",
) -> DataFrame:
    """Join a subset of a table to the table's other rows that share the same non-null key."""
    matched = join_many_to_many(subset, add_suffix(table, suffix, exclude=[key]), [key])
    return matched.filter(col(id_column) != col(id_column + suffix))
