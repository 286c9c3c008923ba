"""Read raw tables from an input directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecraft.errors import SchemaError
from tablecraft.operators.literals import small_table
from tablecraft.sources.folders import glob_paths, escape_glob, qualify_path
from tablecraft.sources.schemas import SCHEMAS

MAX_BATCH_BYTES_SETTING = "spark.tablecraft.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 * 2**30

# (actual, expected) type pairs that the Parquet reader converts losslessly.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("int", "double"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise :class:`SchemaError` for missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and (actual, expected) not in _COMPATIBLE_TYPES:
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(
            f"{table_name} does not match its declared schema: {'; '.join(errors)}"
        )


def get_table_path(input_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<input_dir>/<name>.parquet`` with its declared schema.

    The file schema is validated first, since a missing column would otherwise be read as all nulls.
    """
    return _read_validated(spark, [get_table_path(input_dir, name)], name)


def read_table_files(
    spark: SparkSession, input_dir: str, name: str, files: Sequence[str]
) -> DataFrame:
    """Read a subset of a table's files by fully qualified path, without opening the others."""
    if not files:
        return small_table(spark, [], SCHEMAS[name])
    table_path = qualify_path(spark, get_table_path(input_dir, name))
    # Set basePath so that partition directories such as season=2023 are still read as columns.
    options = {"basePath": table_path} if files[0].startswith(f"{table_path}/") else {}
    return _read_validated(
        spark, [escape_glob(file) for file in files], name, **options
    )


def read_table_parts(spark: SparkSession, input_dir: str, name: str) -> list[DataFrame]:
    """Return one DataFrame per table part, including parts like ``<name>_2017.parquet``."""
    paths = glob_paths(spark, f"{input_dir}/{name}{{,_*}}.parquet")
    return [
        _read_validated(spark, [path], name)
        for path in paths or [get_table_path(input_dir, name)]
    ]


def _read_validated(
    spark: SparkSession, paths: list[str], name: str, **options: str
) -> DataFrame:
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    reader = spark.read.options(**options)
    validate_schema(reader.parquet(*paths).schema, expected_schema, name)
    return reader.schema(expected_schema).parquet(*paths)


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw table as a file stream with a size limit per micro-batch."""
    max_batch_bytes = spark.conf.get(
        MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)
    )
    reader = spark.readStream.schema(read_table(spark, input_dir, name).schema)
    # Use a glob so that the source can be a single file; a plain path must be a directory.
    path = f"{input_dir}/{{{name}}}.parquet"
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)
