"""Exact precision-recall and ROC analysis.

All metrics build on :func:`threshold_counts`, which aggregates tied scores before computing
cumulative sums across tasks. Scores are never binned or collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tablecraft.functions.names import ColumnLike, col, cols
from tablecraft.functions.numbers import finite, safe_divide
from tablecraft.operators.filters import drop_missing
from tablecraft.operators.quantiles import approximate_quantiles
from tablecraft.operators.series import Series
from tablecraft.operators.windows import running_sums

# Number of evenly spaced quantiles that represent each class in the approximate AUC.
SKETCH_POINTS = 1_000
_SKETCH_RANK_ERROR = 1e-4


def _prepare_scored_rows(
    df: DataFrame, label: ColumnLike, score: ColumnLike, by: Sequence[str]
) -> DataFrame:
    scored_df = df.select(
        *cols(by), col(label).alias("_positive"), finite(score).alias("threshold")
    )
    return drop_missing(scored_df, ["_positive", "threshold"])


def _cumulative_counts(
    scored_df: DataFrame, by: Sequence[str], split: bool
) -> DataFrame:
    counts_df = scored_df.groupBy(*cols(by), "threshold").agg(
        count_if("_positive").alias("positives_at"),
        count_if(~F.col("_positive")).alias("negatives_at"),
    )
    positives = F.col("positives_at")
    negatives = F.col("negatives_at")
    return running_sums(
        counts_df.withColumn("_descending", -F.col("threshold")),
        Series(by, ["_descending"], split),
        {"tp": positives, "fp": negatives},
        totals={"positives": positives, "negatives": negatives},
    ).drop("_descending")


def threshold_counts(
    df: DataFrame, label: ColumnLike, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct finite score, used as an inclusive decision ``threshold``.

    Each row has the counts at exactly that score (``positives_at``, ``negatives_at``), at or above
    it (``tp``, ``fp``) and overall (``positives``, ``negatives``), plus the derived rates.
    """
    return _cumulative_counts(
        _prepare_scored_rows(df, label, score, by), by, split=True
    ).withColumns(
        {
            "precision_score": safe_divide("tp", F.col("tp") + F.col("fp")),
            "recall_score": coalesce(safe_divide("tp", "positives"), lit(0.0)),
            "false_positive_rate": safe_divide("fp", "negatives"),
            "true_positive_rate": safe_divide("tp", "positives"),
        }
    )


def area_under_roc(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc``, counting tied pairs as one half."""
    # Use doubles because the pair count overflows 64 bits at a few billion rows.
    concordant_pairs = F.sum(
        F.col("negatives_at") * (F.col("tp") - F.col("positives_at") / 2)
    )
    total_pairs = F.sum("positives_at").cast("double") * F.sum("negatives_at")
    return counts_df.groupBy(cols(by)).agg(
        F.sum("positives_at").alias("positives"),
        F.sum("negatives_at").alias("negatives"),
        safe_divide(concordant_pairs, total_pairs).alias("auc"),
    )


def lowest_threshold_at_precision(
    counts_df: DataFrame, min_precision: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the counts at the lowest threshold that meets ``min_precision``, if there is one."""
    eligible_df = counts_df.filter(F.col("precision_score") >= min_precision)
    point = min_by(struct(*cols(counts_df.columns)), "threshold").alias("point")
    return (
        eligible_df.groupBy(cols(by))
        .agg(point)
        .filter(F.col("point").isNotNull())
        .select("point.*")
    )


def match_operating_point(
    a_df: DataFrame, b_df: DataFrame, min_precision: float
) -> DataFrame:
    """Compare the threshold counts of two scores at a matched false positive rate.

    Takes the recall at the lowest threshold of ``a_df`` that meets ``min_precision``, and the
    lowest false positive rate for that recall. Then finds the highest threshold of ``b_df`` with
    at least that rate.
    """

    def collect_scalar(df: DataFrame, aggregate: Column) -> Column:
        return lit(df.agg(aggregate).first()[0]).cast("double")

    recall = collect_scalar(
        lowest_threshold_at_precision(a_df, min_precision), F.max("true_positive_rate")
    )
    fpr = collect_scalar(
        a_df.filter(F.col("true_positive_rate") >= recall), F.min("false_positive_rate")
    )
    point_df = b_df.filter(F.col("false_positive_rate") >= fpr).agg(
        recall.alias("recall_a"),
        fpr.alias("false_positive_rate_a"),
        F.max("threshold").alias("threshold_b"),
        max_by("true_positive_rate", "threshold").alias("recall_b"),
    )
    return point_df.filter(F.col("threshold_b").isNotNull())


def approximate_area_under_roc(
    df: DataFrame, label: ColumnLike, score: ColumnLike, by: Sequence[str]
) -> DataFrame:
    """Return exact ``positives`` and ``negatives`` and an ``auc_estimate``, without a full sort.

    Each class is approximated by evenly spaced quantiles from a mergeable sketch. This shifts its
    CDF by at most half a quantile step plus the sketch's rank error, so the AUC error is below
    0.002 for any score distribution.
    """
    probabilities = [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)]

    def build_sketch(is_positive: bool) -> Column:
        scores = when(F.col("_positive") == is_positive, F.col("threshold"))
        quantiles = approximate_quantiles(scores, probabilities, _SKETCH_RANK_ERROR)
        return struct(lit(is_positive).alias("_positive"), quantiles.alias("_scores"))

    sketches_df = (
        _prepare_scored_rows(df, label, score, by)
        .groupBy(cols(by))
        .agg(
            count_if("_positive").alias("_positives"),
            count_if(~F.col("_positive")).alias("_negatives"),
            inline(array(build_sketch(True), build_sketch(False))),
        )
    )
    group_keys = [*by, "_positives", "_negatives"]
    # Each group now has at most 2 * SKETCH_POINTS rows, so there is no need to split it.
    counts_df = _cumulative_counts(
        sketches_df.withColumn("threshold", explode("_scores")), group_keys, False
    )
    return area_under_roc(counts_df, group_keys).select(
        *cols(by),
        F.col("_positives").alias("positives"),
        F.col("_negatives").alias("negatives"),
        F.col("auc").alias("auc_estimate"),
    )
