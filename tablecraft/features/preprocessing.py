"""Fit/transform preprocessing: imputation, ratio features, scaling and one-hot encoding.

The stages are MLlib transformers, so a fitted pipeline can be saved and loaded. They replace
MLlib's ``Imputer``, whose median is approximate, and ``StandardScaler``, which uses the sample
standard deviation and cannot skip nulls. Non-finite values are treated as null throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, TypeVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat,
    isnull,
    lit,
    stddev_pop,
    when,
)

from tablecraft.functions.conditions import lookup
from tablecraft.functions.names import col
from tablecraft.functions.numbers import finite, safe_divide
from tablecraft.operators.checks import report_unknown_values
from tablecraft.operators.joins import join_lookup
from tablecraft.operators.literals import small_table
from tablecraft.operators.quantiles import column_medians
from tablecraft.operators.series import Series, max_series_rows
from tablecraft.operators.stacking import explode_rows, melt, union_all
from tablecraft.operators.windows import sequence_number
from tablecraft.scratch import checkpoint, materialize

FEATURES = "features"

_CATEGORY_INDEX_SCHEMA = "column_name string, value string, slot int"

# Columns with at most this many categories use an inline expression, avoiding a join on every pass.
_MAX_INLINE_CATEGORIES = 32

# With at most this many categories in total, indexing runs on the driver, saving three Spark jobs.
_MAX_LOCAL_CATEGORIES = 256


class _MappingTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for transformers whose state is a small mapping keyed by column name."""

    columnSettings = Param(
        Params._dummy(), "columnSettings", "what the stage knows per column"
    )

    def __init__(self, settings: Mapping[str, Any] | None = None) -> None:
        super().__init__()
        self._set(columnSettings=dict(settings or {}))

    @property
    def settings(self) -> dict[str, Any]:
        """The configured or fitted parameters for each column."""
        return self.getOrDefault(self.columnSettings)


class MedianImputer(_MappingTransformer):
    """Imputes missing values in each column with its exact training median."""

    @classmethod
    def learn(cls, train: DataFrame, columns: Sequence[str]) -> MedianImputer:
        """Compute each column's median. An all-null column has no median and stays null."""
        return cls(column_medians(train, {name: finite(name) for name in columns}))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(finite(name), lit(fill))
                for name, fill in self.settings.items()
            }
        )


class RatioTransformer(_MappingTransformer):
    """Adds ratios, given as ``name: (numerator, denominator)``; division by zero returns null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: safe_divide(*map(finite, operands))
                for name, operands in self.settings.items()
            }
        )


class ZScoreScaler(_MappingTransformer):
    """Adds the z-score column ``z_<name>``, which is 0 for null values and constant columns."""

    @classmethod
    def learn(cls, train: DataFrame, columns: Sequence[str]) -> ZScoreScaler:
        """Compute each column's mean and population standard deviation."""

        def moments(value: Column) -> Column:
            return array(
                avg(value), when(F.min(value) < F.max(value), stddev_pop(value))
            )

        return cls(
            train.select([moments(finite(c)).alias(c) for c in columns])
            .first()
            .asDict()
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        def z_score(name: str, mean: float | None, stddev: float | None) -> Column:
            return (
                coalesce((finite(name) - mean) / stddev, lit(0.0))
                if stddev
                else lit(0.0)
            )

        return df.withColumns(
            {
                f"z_{name}": z_score(name, *moments)
                for name, moments in self.settings.items()
            }
        )


class CategoryIndexer(_MappingTransformer):
    """Adds ``<name>_slot``: the value's index in the sorted training categories, or null if unseen.

    ``settings`` holds each column's cardinality. The categories themselves, regardless of count,
    are stored in ``table``, with columns ``column_name``, ``value`` and ``slot``.
    """

    def __init__(
        self, settings: Mapping[str, int] | None = None, table: DataFrame | None = None
    ) -> None:
        super().__init__(settings)
        self.table = table
        self._inline: dict[str, dict[str | None, int]] | None = None

    @classmethod
    def learn(
        cls, train: DataFrame, columns: Sequence[str], null_is_category: bool
    ) -> CategoryIndexer:
        """Index each column's categories in code point order, with null last if it is included."""
        if not columns:
            return cls({}, small_table(train.sparkSession, [], _CATEGORY_INDEX_SCHEMA))
        values = melt(train, {name: col(name).cast("string") for name in columns})
        distinct = (values if null_is_category else values.dropna()).distinct()
        if (
            len(rows := distinct.take(_MAX_LOCAL_CATEGORIES + 1))
            <= _MAX_LOCAL_CATEGORIES
        ):
            return cls._of_few(train.sparkSession, columns, rows)
        categories = checkpoint(distinct)
        sizes = dict.fromkeys(columns, 0) | dict(
            categories.groupBy("column_name").count().collect()
        )
        is_high_cardinality = max(sizes.values()) > max_series_rows(train)
        numbered = sequence_number(
            categories.withColumn("is_null", isnull("value")),
            Series(["column_name"], ["is_null", "value"], split=is_high_cardinality),
            "place",
        )
        slot = (F.col("place") - 1).cast("int").alias("slot")
        return cls(sizes, materialize(numbered.select("column_name", "value", slot)))

    @classmethod
    def _of_few(
        cls, spark: SparkSession, columns: Sequence[str], rows: list[Row]
    ) -> CategoryIndexer:
        sizes, index_rows = dict.fromkeys(columns, 0), []
        for name, value in sorted(
            rows, key=lambda row: (row.value is None, row.value or "")
        ):
            index_rows.append((name, value, sizes[name]))
            sizes[name] += 1
        return cls(sizes, small_table(spark, index_rows, _CATEGORY_INDEX_SCHEMA))

    def slots_of(self, name: str) -> DataFrame:
        """Return the ``value`` to ``slot`` lookup table for one column."""
        return self.table.filter(F.col("column_name") == name).drop("column_name")

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the category table along with the params."""
        return _CategoryIndexerWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads an indexer saved with :meth:`write`."""
        return _CategoryIndexerReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        key_cols = {f"_text_{name}": col(name).cast("string") for name in self.settings}
        indexed = keyed = df.drop(
            *(f"{name}_slot" for name in self.settings)
        ).withColumns(key_cols)
        for name, key in zip(self.settings, key_cols):
            if mapping := self._inline_slots().get(name):
                indexed = indexed.withColumn(f"{name}_slot", lookup(key, mapping))
            else:
                lookup_df = self.slots_of(name).withColumnRenamed(
                    "slot", f"{name}_slot"
                )
                indexed = join_lookup(
                    indexed, lookup_df, {key: "value"}, null_safe=True, count_in=keyed
                )
        return indexed.drop(*key_cols)

    def _inline_slots(self) -> dict[str, dict[str | None, int]]:
        """Collect and cache the value-to-index mappings of low-cardinality columns."""
        if self._inline is None:
            mappings = {
                name: {}
                for name, size in self.settings.items()
                if size <= _MAX_INLINE_CATEGORIES
            }
            for name, value, slot in self.table.filter(
                F.col("column_name").isin([*mappings])
            ).collect():
                mappings[name][value] = slot
            self._inline = mappings
        return self._inline


class _CategoryIndexerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/slots")


class _CategoryIndexerReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryIndexer:
        stage = super().load(path)
        stage.table = self.sparkSession.read.schema(_CATEGORY_INDEX_SCHEMA).parquet(
            f"{path}/slots"
        )
        return stage


class _OneHotIndexer(_MappingTransformer):
    """Adds ``<name>_index``, mapping null slots to an extra index that the encoder drops."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{name}_index": coalesce(col(f"{name}_slot"), lit(num_categories))
                for name, num_categories in self.settings.items()
            }
        )


class Preprocessor(Estimator):
    """Fits a preprocessing pipeline that outputs the ``features`` vector.

    The vector contains the z-scores of the numeric columns and ratios, one indicator per training
    category (none dropped), and the passthrough columns. Unseen categories encode as all zeros.
    """

    def __init__(
        self,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        ratios: Mapping[str, tuple[str, str]] | None = None,
        passthrough: Sequence[str] = (),
        impute: bool = True,
        null_is_category: bool = False,
    ) -> None:
        super().__init__()
        self.numeric = numeric
        self.categorical = categorical
        self.ratios = ratios or {}
        self.passthrough = passthrough
        self.impute = impute
        self.null_is_category = null_is_category

    @property
    def settings(self) -> dict[str, Any]:
        """The parameters that, together with the training data, determine the fitted model."""
        names = (
            "numeric",
            "categorical",
            "ratios",
            "passthrough",
            "impute",
            "null_is_category",
        )
        return {name: getattr(self, name) for name in names}

    def _fit(self, train: DataFrame) -> PipelineModel:
        imputer = (
            MedianImputer.learn(train, self.numeric) if self.impute else MedianImputer()
        )
        ratios = RatioTransformer(self.ratios)
        derived = ratios.transform(imputer.transform(train))
        scaler = ZScoreScaler.learn(derived, [*self.numeric, *self.ratios])
        indexer = CategoryIndexer.learn(train, self.categorical, self.null_is_category)
        sizes = {name: size for name, size in indexer.settings.items() if size}
        assembler = VectorAssembler(
            inputCols=[
                *(f"z_{name}" for name in scaler.settings),
                *(f"{name}_indicators" for name in sizes),
                *self.passthrough,
            ],
            outputCol=FEATURES,
        )
        return PipelineModel(
            [
                imputer,
                ratios,
                scaler,
                indexer,
                *_build_one_hot_stages(train, sizes),
                assembler,
            ]
        )


def _build_one_hot_stages(
    train: DataFrame, sizes: Mapping[str, int]
) -> list[Transformer]:
    if not sizes:
        return []
    index_cols = [f"{name}_index" for name in sizes]
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=[f"{name}_indicators" for name in sizes]
    )
    # The encoder only learns the maximum index, which is already known, so fit it on a single row.
    schema = ", ".join(f"`{index_col}` int" for index_col in index_cols)
    max_index_df = small_table(train.sparkSession, [list(sizes.values())], schema)
    return [_OneHotIndexer(sizes), encoder.fit(max_index_df)]


StageType = TypeVar("StageType", bound=Transformer)


def get_stage(model: PipelineModel, stage_type: type[StageType]) -> StageType:
    """Return the first stage of the given type from a fitted pipeline."""
    return next(stage for stage in model.stages if isinstance(stage, stage_type))


def build_feature_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a table mapping each ``feature_index`` to its ``feature`` name, such as ``deck_B``."""
    indexer = get_stage(model, CategoryIndexer)
    scaled = {f"z_{name}": name for name in get_stage(model, ZScoreScaler).settings}
    categorical = {f"{name}_indicators": name for name in indexer.settings}
    numeric_rows, indicator_dfs, offset = [], [], 0
    for column in get_stage(model, VectorAssembler).getInputCols():
        if name := categorical.get(column):
            feature_name = _indicator_name(name, F.col("value"))
            indicator_dfs.append(
                indexer.slots_of(name).select(F.col("slot") + offset, feature_name)
            )
            offset += indexer.settings[name]
        else:
            numeric_rows.append((offset, scaled.get(column, column)))
            offset += 1
    numeric_df = small_table(spark, numeric_rows, "feature_index int, feature string")
    return union_all(
        [numeric_df, *(df.toDF(*numeric_df.columns) for df in indicator_dfs)]
    )


def get_feature_names(model: PipelineModel) -> list[str]:
    """Collect the feature names in order. For wide vectors, join to :func:`build_feature_table`."""
    spark = get_stage(model, CategoryIndexer).table.sparkSession
    return [name for _, name in sorted(build_feature_table(spark, model).collect())]


def _indicator_name(name: str, value: Column) -> Column:
    return concat(lit(f"{name}_"), coalesce(value.cast("string"), lit("None")))


def reject_unseen_categories(model: PipelineModel, df: DataFrame) -> None:
    """Raise :class:`DataQualityError` if ``df`` contains a category not seen during training."""
    indexer = get_stage(model, CategoryIndexer)
    unseen_exprs = {
        name: when(col(f"{name}_slot").isNull(), concat(lit(f"{name}="), col(name)))
        for name in indexer.settings
    }
    if unseen_exprs:
        unseen_df = melt(indexer.transform(df), unseen_exprs).dropna().distinct()
        report_unknown_values(unseen_df, "categories", strict=True)


def explode_features(
    model: PipelineModel, preprocessed_df: DataFrame, id_column: str
) -> DataFrame:
    """Explode z-scores and active one-hot indicators into rows of feature index, name and value."""
    scaled = get_stage(model, ZScoreScaler).settings
    entries = [
        {"feature_index": index, "feature": name, "feature_value": col(f"z_{name}")}
        for index, name in enumerate(scaled)
    ]
    offset = len(scaled)
    for name, size in get_stage(model, CategoryIndexer).settings.items():
        feature_name = _indicator_name(name, col(name))
        index = col(f"{name}_slot") + offset
        entries.append(
            {"feature_index": index, "feature": feature_name, "feature_value": 1.0}
        )
        offset += size
    return explode_rows(preprocessed_df, entries, [id_column]).filter(
        F.col("feature_index").isNotNull()
    )
