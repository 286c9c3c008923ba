"""Score DataFrames with fitted models."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablecraft.functions.names import cols


def with_score(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add a scalar score column: the positive-class probability, raw margin or prediction."""
    if model.hasParam("probabilityCol"):
        score = vector_to_array("probability")[1]
    elif model.hasParam("rawPredictionCol"):
        score = vector_to_array("rawPrediction")[1]
    else:
        score = col("prediction")
    return model.transform(df).select(
        *cols(df.columns), score.alias(output_col, metadata={})
    )
