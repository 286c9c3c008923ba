"""Cluster similar sets within candidate groups, without enumerating all pairs.

Each task processes one tile of sets and returns only a spanning forest of its edges. A group too
large for one tile is hashed into overlapping partitions (lanes), which connects a large cluster of
near-duplicates in linear time. Members outside the group's largest component then probe all other
members in a block nested-loop join, so no edge is missed. If there are many such members, the group
is first repartitioned by its sets' rarest tokens, which avoids comparing sets that share a long
passage and little else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablecraft.llm.components import connected_components
from tablecraft.llm.frames import map_groups
from tablecraft.llm.ragged import RaggedArray
from tablecraft.llm.set_links import PrefixEntries, find_spanning_edges
from tablecraft.operators.joins import join_lookup, with_group_aggregates
from tablecraft.scratch import Materializer

# Each set counts as at least this many tokens, which also bounds the number of sets per tile.
MIN_SET_WEIGHT = 200

# Each probe block replicates its group. At this many blocks or more, regrouping may be cheaper.
_LARGE_GROUP_BLOCKS = 4

_TILE_KEY = ["group", "block", "lane"]


def cluster_similar_sets(
    members: DataFrame,
    contents: DataFrame,
    to_sets: Callable[[pa.Array], RaggedArray],
    min_percent: int,
    tile_tokens: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the ``node`` and ``component`` of every node that is linked to another.

    ``members`` has ``group``, ``node`` and its ``weight`` in tokens. ``contents`` has ``node`` and
    the ``content`` that ``to_sets`` converts to distinct tokens. Two nodes are linked only if their
    Jaccard similarity is at least ``min_percent`` percent, and always if they also share a group.
    Each task holds about twice ``tile_tokens`` at a time.
    """
    tiled_join = _TiledSimilarityJoin(
        contents, to_sets, min_percent, tile_tokens, materializer
    )
    weighted = members.withColumn("weight", greatest("weight", lit(MIN_SET_WEIGHT)))
    sized = materializer(
        with_group_aggregates(
            weighted, ["group"], "node", lanes=tiled_join.lanes_needed()
        )
    )
    two_lanes = explode(
        array_distinct(array(_hash_bucket("lanes", 0), _hash_bucket("lanes", 1)))
    )
    initial = sized.withColumns({"block": lit(0), "component": col("node")})
    components = connected_components(
        tiled_join.links(initial.withColumn("lane", two_lanes)), materializer
    )
    multi_lane = sized.filter("lanes > 1").drop("lanes")
    if multi_lane.isEmpty():
        return components
    label_columns = {"component": coalesce("component", "node"), "leads": lit(True)}
    labelled = materializer(
        multi_lane.join(components, "node", "left").withColumns(label_columns)
    )
    probe_plan = tiled_join.plan_visits(labelled)
    if probe_plan.isEmpty():
        return components
    extra_edges = tiled_join.links(tiled_join.cheapest_tiles(labelled, probe_plan))
    return connected_components(components.unionByName(extra_edges), materializer)


@dataclass(frozen=True)
class _TiledSimilarityJoin:
    """A set similarity self-join that runs in size-bounded tiles.

    Labelled members carry their current ``component`` and a ``leads`` flag, which is true for at
    least one member of every pair that can be linked.
    """

    contents: DataFrame
    to_sets: Callable[[pa.Array], RaggedArray]
    min_percent: int
    tile_tokens: int
    store: Materializer

    def lanes_needed(self) -> Column:
        """Return an aggregate expression for the number of lanes the members require."""
        return self._shares(F.sum("weight"), F.count("*"))

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return edges between the components of similar members within each tile."""
        to_sets = self.to_sets
        min_percent = self.min_percent

        def find_tile_edges(labels: pa.Array, content: pa.Array) -> Iterator[tuple]:
            return zip(
                *find_spanning_edges(labels.to_numpy(), to_sets(content), min_percent)
            )

        with_content = tiles.join(self.contents, "node").select(
            *_TILE_KEY, "component", "content"
        )
        return map_groups(
            with_content, _TILE_KEY, find_tile_edges, "node long, component long"
        )

    def plan_visits(self, labelled: DataFrame) -> DataFrame:
        """Compute the number of ``blocks`` and ``lanes`` for each group that may be missing edges.

        A missing edge has an endpoint outside the ``main`` component and an endpoint with ``leads``
        set. Whichever of these two subsets is smaller becomes the probe side of the join.
        """
        components = labelled.groupBy("group", "component").agg(
            F.count("*").alias("sets"),
            F.sum("weight").alias("weight"),
            count_if("leads").alias("leaders"),
            F.sum(when(col("leads"), col("weight"))).alias("leader_weight"),
        )
        n_sets, weight = F.sum("sets"), F.sum("weight")
        largest = F.max(struct("sets", "weight", "component"))
        probe_with_leaders = F.sum("leaders") < n_sets - largest["sets"]
        n_probes = least(F.sum("leaders"), n_sets - largest["sets"])
        probe_weight = when(probe_with_leaders, F.sum("leader_weight")).otherwise(
            weight - largest["weight"]
        )
        n_blocks = self._shares(probe_weight, n_probes)
        n_lanes = self._shares(weight, n_sets)
        probe_plan = components.groupBy("group").agg(
            largest["component"].alias("main"),
            probe_with_leaders.alias("leaders_visit"),
            n_blocks.alias("blocks"),
            n_lanes.alias("lanes"),
            (
                probe_weight.cast("double") * n_lanes + weight.cast("double") * n_blocks
            ).alias("tokens"),
        )
        return self.store(probe_plan.filter("blocks > 0"))

    def cheapest_tiles(self, labelled: DataFrame, probe_plan: DataFrame) -> DataFrame:
        """Build the planned tiles, regrouping large groups if that shuffles fewer tokens."""
        is_large = col("blocks") >= _LARGE_GROUP_BLOCKS
        if baseline_cost := _count_shuffled_tokens(probe_plan.filter(is_large)):
            large_groups = join_lookup(
                labelled, probe_plan.filter(is_large), ["group"], "left_semi"
            )
            regrouped = self._by_rarest_tokens(large_groups)
            regrouped_plan = self.plan_visits(regrouped)
            if _count_shuffled_tokens(regrouped_plan) < baseline_cost:
                small_group_tiles = _build_tiles(labelled, probe_plan.filter(~is_large))
                return small_group_tiles.unionByName(
                    _build_tiles(regrouped, regrouped_plan)
                )
        return _build_tiles(labelled, probe_plan)

    def _shares(self, weight: Column, n_sets: Column) -> Column:
        return least(ceil(weight / self.tile_tokens), n_sets)

    def _by_rarest_tokens(self, labelled: DataFrame) -> DataFrame:
        """Regroup labelled members by the prefix tokens on which they could match a similar set.

        Tokens with identical posting lists form one group. The smaller of two similar sets has
        ``leads`` set.
        """
        nodes = self.store(labelled.select("node", "weight", "component").distinct())
        entries = with_group_aggregates(
            self._prefixes(nodes),
            ["token"],
            "node",
            group=bit_xor(xxhash64("node")),
            least_need=F.min("need"),
            most_room=F.max("room"),
        )
        candidates = entries.filter("least_need <= room AND need <= most_room")
        is_leader = bool_or(col("need") <= col("room")).alias("leads")
        return self.store(
            candidates.groupBy("group", "node").agg(is_leader).join(nodes, "node")
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes' :class:`PrefixEntries`. Token counts are pre-aggregated per lane."""
        to_sets = self.to_sets
        min_percent = self.min_percent

        def count_tokens(lanes: pa.Array, content: pa.Array) -> tuple:
            tokens, token_counts = np.unique(
                to_sets(content).values, return_counts=True
            )
            return pa.repeat(lanes[0], len(tokens)), tokens, token_counts

        def extract_prefixes(lane_rows: pa.Table, shared_tokens: pa.Table) -> pa.Table:
            sets = to_sets(lane_rows["content"].combine_chunks())
            tokens, codes = np.unique(sets.values.astype(np.int64), return_inverse=True)
            token_counts = np.ones(len(tokens), np.int64)
            token_counts[tokens.searchsorted(shared_tokens["token"].to_numpy())] = (
                shared_tokens["holders"].to_numpy()
            )
            rows, prefix_codes, *bounds = PrefixEntries.of(
                RaggedArray(codes, sets.offsets), token_counts, min_percent
            )
            columns = [
                lane_rows["node"].to_numpy()[rows],
                tokens[prefix_codes],
                *bounds,
            ]
            return pa.table(columns, ["node", "token", "need", "room"])

        lane = pmod(xxhash64("node"), nodes.agg(self.lanes_needed()).first()[0]).alias(
            "lane"
        )
        partitioned = self.store(
            nodes.join(self.contents, "node").select(lane, "node", "content")
        )
        tasks = partitioned.selectExpr("lane AS task", "lane", "content")
        lane_counts = self.store(
            map_groups(tasks, ["task"], count_tokens, "lane long, token long, own long")
        )
        total_counts = with_group_aggregates(
            lane_counts, ["token"], "lane", holders=F.sum("own")
        )
        cogrouped = partitioned.groupBy("lane").cogroup(
            total_counts.filter("holders > 1").groupBy("lane")
        )
        return self.store(
            cogrouped.applyInArrow(
                extract_prefixes, "node long, token long, need long, room long"
            )
        )


def _hash_bucket(count: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "node"), count)


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _count_shuffled_tokens(probe_plan: DataFrame) -> float:
    return probe_plan.agg(F.sum("tokens")).first()[0] or 0.0


def _build_tiles(labelled: DataFrame, probe_plan: DataFrame) -> DataFrame:
    """Pair each block of a group's probe rows with each lane of its members."""
    own_lane = _hash_bucket("lanes", 0)
    is_outside_main = col("component") != col("main")
    members = join_lookup(labelled, probe_plan, ["group"], "inner")
    build_side = members.withColumn("lane", own_lane).withColumn(
        "block", _explode_range("blocks")
    )
    probe_side = (
        members.filter(
            when(col("leaders_visit"), col("leads")).otherwise(is_outside_main)
        )
        .withColumn("block", _hash_bucket("blocks", 2))
        .withColumn("lane", _explode_range("lanes"))
    )
    return build_side.unionByName(probe_side.filter(col("lane") != own_lane))
