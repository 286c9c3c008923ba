"""Persisted forests that support resumable training and score new rows one part at a time.

The model directory contains one journal per fit. A journal stores the fitted preprocessing and
each part, either as MLlib models or, for a large forest, as a table of branches. A version points
to the current journal. Internal paths are relative, so the directory can be copied. No step holds
more than one subtree model in memory, and splits are read as a DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from tablecraft.features.preprocessing import (
    FEATURES,
    Preprocessor,
    build_feature_table,
)
from tablecraft.functions.names import cols
from tablecraft.functions.numbers import safe_divide
from tablecraft.models.branches import BRANCH_SCHEMA, Grove, with_grove_vote
from tablecraft.models.forests import (
    Forest,
    Part,
    Piece,
    Visitor,
    plan_tree_batches,
    plan_forest_parts,
    run_with_temporary_model,
    with_mean_prediction,
)
from tablecraft.models.journal import Journal, Step, name_of, table_fingerprint
from tablecraft.models.learners import prepare_training_examples
from tablecraft.operators.joins import enrich
from tablecraft.operators.ordering import add_surrogate_ids
from tablecraft.operators.stacking import union_tagged
from tablecraft.scratch import Materializer
from tablecraft.sources.folders import read_text, write_text
from tablecraft.sources.versions import list_complete_versions, new_version

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestClassificationModel, RandomForestRegressionModel)
}

# The subset of MLlib's saved node schema that is read. Leaf nodes have child IDs of -1.
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<rawCount bigint, gain double, leftChild int, split struct<featureIndex int>>
"""
_CONTENTS = "forest.json"
_PREPROCESSING = "preprocessing"
_RAW = "_raw"


@dataclass(frozen=True)
class StoredForest:
    """A fitted preprocessing pipeline and the persisted parts of a forest trained on its output."""

    spark: SparkSession
    preprocessing: PipelineModel
    parts: list[Step]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        id_column: str,
        label: str,
        preprocessor: Preprocessor,
        forest: Forest,
        seed: int,
        path: str,
    ) -> StoredForest:
        """Train a forest on raw rows and save it to ``path``, superseding any earlier one when done.

        Parts completed by an earlier run with the same data, settings and seed are reused. The
        resulting forest is the same no matter how often training was interrupted.
        """
        spark = train_df.sparkSession
        fit_inputs = {
            "rows": [table_fingerprint(train_df), id_column, label],
            "preprocessor": preprocessor.settings,
            "forest": {
                **vars(forest),
                "learner": forest.learner.__name__,
                "seed": seed,
            },
        }
        journal = _open_journal(spark, path, name_of(fit_inputs))
        preprocessing_step = journal.finish(
            _PREPROCESSING, lambda folder: preprocessor.fit(train_df).save(folder)
        )
        preprocessing = PipelineModel.load(preprocessing_step.folder)
        examples = prepare_training_examples(
            preprocessing.transform(train_df), id_column, label
        )
        if batch_trainers := plan_tree_batches(examples, forest, seed):
            steps = [partial(_save_grove, trainer) for trainer in batch_trainers]
        else:
            steps = [
                partial(_save_part, part)
                for part in plan_forest_parts(examples, forest, seed)
            ]
        parts = [
            journal.finish(_part_name(index), step) for index, step in enumerate(steps)
        ]
        with new_version(spark, path) as version_path:
            manifest = {"fit": name_of(fit_inputs), "parts": len(parts), **fit_inputs}
            write_text(
                spark, f"{version_path}/{_CONTENTS}", json.dumps(manifest) + "\n"
            )
        return cls(spark, preprocessing, parts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredForest | None:
        """Load the latest complete forest at ``path``, if any, without reading its trees."""
        if not (versions := list_complete_versions(spark, path)):
            return None
        manifest = json.loads(read_text(spark, f"{versions[-1]}/{_CONTENTS}"))
        journal = _open_journal(spark, path, manifest["fit"])
        parts = [
            journal.finished(_part_name(index)) for index in range(manifest["parts"])
        ]
        return cls(
            spark, PipelineModel.load(journal.finished(_PREPROCESSING).folder), parts
        )

    @property
    def trees(self) -> int:
        """The total number of trees across all parts."""
        return sum(part.facts["trees"] for part in self.parts)

    def with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean tree prediction to raw rows, which may have nulls and unseen categories."""
        # Preprocessing imputes columns in place, so preserve the original values in a struct.
        packed_df = df.withColumn(_RAW, struct(*cols(df.columns)))
        features_df = self.preprocessing.transform(packed_df).select(_RAW, FEATURES)
        if tree_batches := self._groves():
            scored_df = with_grove_vote(
                features_df,
                [lambda _, batch=batch: batch for batch in tree_batches],
                output_col,
            )
        else:
            parts = [
                Part(part.facts["trees"], partial(self._show, part))
                for part in self.parts
            ]
            scored_df = with_mean_prediction(features_df, parts, output_col)
        return scored_df.select(f"{_RAW}.*", *cols([output_col]))

    def splits(self) -> DataFrame:
        """Return the ``tree``, ``feature``, ``row_count`` and impurity ``gain`` of each split."""
        split_dfs = [batch.splits() for batch in self._groves()] or map(
            self._splits_of, self.parts
        )
        return self._named(split_dfs).select("tree", "feature", "row_count", "gain")

    def importance(self) -> DataFrame:
        """Rank the features used in splits by their mean share of each tree's row-weighted gain.

        Ties are broken by name. Importances sum to 1 unless a tree consists of a single leaf.
        """
        sum_exprs = (F.sum(name).alias(name) for name in ("gain", "splits"))
        per_tree_df = self._gains().groupBy("tree", "feature").agg(*sum_exprs)
        gain_share = (
            safe_divide("gain", F.sum("gain").over(Window.partitionBy("tree")))
            / self.trees
        )
        importance_df = (
            per_tree_df.withColumn("share", gain_share)
            .groupBy("feature")
            .agg(
                F.sum("share").alias("importance"), F.sum("splits").alias("split_count")
            )
        )
        return add_surrogate_ids(
            importance_df, [desc("importance"), "feature"], "importance_rank"
        )

    def _gains(self) -> DataFrame:
        """Return partial sums of the split count (``splits``) and row-weighted ``gain``."""
        if tree_batches := self._groves():
            return self._named(batch.gains() for batch in tree_batches)
        weighted_gain = col("gain") * col("row_count")
        return self.splits().withColumns({"gain": weighted_gain, "splits": lit(1)})

    def _named(self, part_dfs: Iterable[DataFrame]) -> DataFrame:
        """Union the per-part DataFrames, assign global tree IDs and join the feature names."""
        tree_offsets = accumulate(
            (part.facts["trees"] for part in self.parts), initial=0
        )
        tree_id = (col("first_tree") + col("tree")).cast("int")
        combined_df = union_tagged(
            dict(zip(tree_offsets, part_dfs)), "first_tree"
        ).withColumn("tree", tree_id)
        return enrich(
            combined_df,
            build_feature_table(self.spark, self.preprocessing),
            ["feature_index"],
        )

    def _groves(self) -> list[Grove]:
        """Load the tree batches of an executor-trained forest; empty for any other forest."""
        return [
            Grove(_read_subtrees(self.spark, part.folder), **part.facts)
            for part in self.parts
            if "pieces" not in part.facts
        ]

    def _splits_of(self, part: Step) -> DataFrame:
        reader = self.spark.read.schema(_NODE_SCHEMA)
        node = col("nodeData")
        nodes_df = reader.parquet(f"{_subtree_folder(part.folder, '*')}/data")
        return nodes_df.filter(node["leftChild"] >= 0).select(
            col("treeID").alias("tree"),
            node["split"]["featureIndex"].alias("feature_index"),
            node["rawCount"].alias("row_count"),
            node["gain"].alias("gain"),
        )

    def _show(self, part: Step, visitor: Visitor) -> None:
        for index, metadata in enumerate(part.facts["pieces"]):
            load_model = partial(
                _MODEL_TYPES[metadata["type"]].load, _subtree_folder(part.folder, index)
            )
            location = Piece(tuple(metadata["regions"]), metadata["is_crown"])
            run_with_temporary_model(
                self.spark, metadata["nodes"], load_model, partial(visitor, location)
            )


def _open_journal(spark: SparkSession, path: str, fit_id: str) -> Journal:
    return Journal(spark, f"{path}/_fits/{fit_id}")


def _part_name(index: int) -> str:
    return f"part-{index:05d}"


def _subtree_folder(part_folder: str, index: int | str) -> str:
    return f"{part_folder}/piece-{index}"


def _read_subtrees(spark: SparkSession, part_folder: str) -> DataFrame:
    return spark.read.schema(BRANCH_SCHEMA).parquet(part_folder)


def _save_grove(grow: Callable[[Materializer], Grove], folder: str) -> dict[str, Any]:
    """Train a tree batch, write its branches to ``folder`` and return its remaining fields."""

    def materialize_branches(branches_df: DataFrame) -> DataFrame:
        branches_df.write.parquet(folder)
        return _read_subtrees(branches_df.sparkSession, folder)

    return {
        name: value
        for name, value in grow(materialize_branches)._asdict().items()
        if name != "branches"
    }


def _save_part(part: Part, folder: str) -> dict[str, Any]:
    """Train a part, save it to ``folder`` and return its metadata, with subtrees in visit order."""
    subtrees: list[dict[str, Any]] = []

    def save_subtree(location: Piece, model: Model) -> None:
        model.save(_subtree_folder(folder, len(subtrees)))
        model_metadata = {"type": type(model).__name__, "nodes": model.totalNumNodes}
        subtrees.append({**location._asdict(), **model_metadata})

    part.show(save_subtree)
    return {"trees": part.trees, "pieces": subtrees}
