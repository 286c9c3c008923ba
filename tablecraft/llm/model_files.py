"""Save and load fitted models on any Spark-supported file system for consistent scoring.

A model is a named tuple of arrays whose sizes do not depend on the corpus. It is stored as a
Parquet table with one row per array, serialized in NumPy's ``.npy`` format and never pickled.
"""

from __future__ import annotations

from io import BytesIO
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tablecraft.errors import SchemaError
from tablecraft.llm.byte_network import ByteNetwork
from tablecraft.llm.language import LanguageModel
from tablecraft.operators.literals import small_table

Model = TypeVar("Model", ByteNetwork, LanguageModel)

_SCHEMA = "name string, content binary"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory."""
    rows = [(name, _to_bytes(values)) for name, values in model._asdict().items()]
    small_table(spark, rows, _SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model saved by :func:`save_model`. Raise :class:`SchemaError` on a type mismatch."""
    contents = dict(
        spark.read.schema(_SCHEMA).parquet(path).take(len(model_cls._fields) + 1)
    )
    if set(contents) != set(model_cls._fields):
        raise SchemaError(f"{path} does not hold a {model_cls.__name__}")
    return model_cls(
        **{name: np.load(BytesIO(content)) for name, content in contents.items()}
    )


def _to_bytes(values: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
