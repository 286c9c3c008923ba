"""Read and write CSV, JSON and Parquet datasets, stored as directories of part files.

Writers add a new version under the output path, along with a file manifest for external tools.
Readers load the current version, or any unversioned file or directory.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, from_csv, spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from tablecraft.functions.conditions import recode
from tablecraft.functions.names import cols
from tablecraft.functions.text import full_match
from tablecraft.operators.columns import NUMBER, TEXT, columns_matching
from tablecraft.operators.literals import small_table
from tablecraft.operators.stacking import union_all, union_tagged
from tablecraft.sources.csv_records import (
    FILE_PATH_COLUMN,
    group_files_by_multiline,
    reassemble_records,
)
from tablecraft.sources.folders import list_data_files, escape_glob
from tablecraft.sources.versions import (
    list_complete_versions,
    get_current_version,
    list_files_as_of,
    new_version,
)

FORMATS = ("csv", "json", "parquet")

# Strings that are read as null in CSV and JSON files.
NULL_STRINGS = ("", "NA")

_NUMBER_PATTERN = r" *[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Inf|Infinity) *"

# Escape quotes by doubling them and preserve leading and trailing whitespace, as other tools
# expect. Spark's defaults do neither.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "nullValue": "NA",
    "emptyValue": "NA",
    "enforceSchema": False,
}
# Spark requires a nullValue, so use a Unicode noncharacter as the sentinel.
_CSV_VERBATIM_OPTIONS = {**_CSV_READ_OPTIONS, "nullValue": "\uffff", "emptyValue": ""}

# Reassembling multiline records costs a shuffle and several passes, so it is only done when a
# file is large enough to fill more than this many tasks.
_MIN_TASKS_FOR_SHUFFLE = 16


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV with a header row. Without a schema, types are inferred from all rows.

    Spark can only split a file across tasks if no value contains a line break. When a file is
    large enough for this to matter, an extra parallel pass detects multiline values. Set
    ``multiline`` explicitly to skip that pass.

    With a schema, very large multiline files are also read in parallel, provided their quoting is
    well-formed. Row order is not preserved in that case.
    """
    if versions := list_complete_versions(spark, path):
        return read_csv_files(
            spark, list_files_as_of(spark, versions[-1]), schema, multiline
        )
    return _read_csv(spark, [path], schema, multiline, _CSV_READ_OPTIONS)


def read_csv_files(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType | str | None = None,
    multiline: bool | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Read the given files like :func:`read_csv`. ``verbatim`` keeps empty strings and ``NA``."""
    if not files:
        return small_table(spark, [], schema or StructType())
    csv_options = _CSV_VERBATIM_OPTIONS if verbatim else _CSV_READ_OPTIONS
    return _read_csv(
        spark, [escape_glob(file) for file in files], schema, multiline, csv_options
    )


def _exceeds_split_size(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether any file is larger than the split size of a single scan task."""
    sizes = [file.size for file in list_data_files(spark, paths)]
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = max(
        sum(sizes) / spark.sparkContext.defaultParallelism,
        sql_conf.filesOpenCostInBytes(),
    )
    return max(sizes, default=0) > min(
        2 * bytes_per_core, sql_conf.filesMaxPartitionBytes()
    )


def _should_shuffle(spark: SparkSession, paths: list[str], files: list[str]) -> bool:
    """Return whether any of ``files`` is too large to read efficiently in a single task."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(paths)
        .filter(col(FILE_PATH_COLUMN).isin(files))
    )
    return not files_df.filter(
        col("length") > _MIN_TASKS_FOR_SHUFFLE * max_partition_bytes
    ).isEmpty()


def _read_multiline_in_parallel(
    spark: SparkSession,
    paths: list[str],
    files: list[str],
    schema: StructType | str,
    csv_options: Mapping[str, object],
) -> DataFrame | None:
    """Read multiline files in parallel.

    Returns ``None`` if the files are too small to justify a shuffle or their records cannot be
    reassembled.
    """
    if not _should_shuffle(spark, paths, files):
        return None
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if (
        records_df := reassemble_records(spark, paths, files, record_schema.names)
    ) is None:
        return None
    options = {
        name: str(value) for name, value in {**csv_options, "header": False}.items()
    }
    parsed_row = from_csv("record", record_schema.toDDL(), options)
    return records_df.select(parsed_row.alias("row")).select("row.*")


def _read_csv(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | str | None,
    multiline: bool | None,
    csv_options: Mapping[str, object],
) -> DataFrame:
    file_groups = {multiline is not False: paths}
    if multiline is None and _exceeds_split_size(spark, paths):
        file_groups = group_files_by_multiline(spark, paths)
        if True in file_groups and schema is not None:
            multiline_df = _read_multiline_in_parallel(
                spark, paths, file_groups[True], schema, csv_options
            )
            if multiline_df is not None:
                single_line_df = spark.read.options(**csv_options).csv(paths, schema)
                return multiline_df.unionByName(
                    single_line_df.filter(
                        col(FILE_PATH_COLUMN).isin(file_groups.get(False, []))
                    )
                )

    def read(**options: object) -> DataFrame:
        def scan(is_multiline: bool) -> DataFrame:
            return spark.read.options(**csv_options, multiLine=is_multiline).csv(
                paths, **options
            )

        # Schema inference covers all files in one scan, in multiline mode if any file needs it.
        if len(file_groups) < 2 or "schema" not in options:
            return scan(any(file_groups))
        return union_all(
            scan(is_multiline).filter(col(FILE_PATH_COLUMN).isin(files))
            for is_multiline, files in file_groups.items()
        )

    if schema is not None:
        return read(schema=schema)
    inferred_df = read(inferSchema=True)

    def read_as_strings(names: Collection[str]) -> DataFrame:
        string_fields = {name: StructField(name, StringType()) for name in names}
        return read(
            schema=StructType(
                [string_fields.get(field.name, field) for field in inferred_df.schema]
            )
        )

    # Spark infers a numeric type for anything Java can parse as a number, such as seat "12D",
    # so validate the raw strings.
    numeric_columns = columns_matching(inferred_df, NUMBER)
    if not numeric_columns:
        return inferred_df
    checks = (bool_and(full_match(name, _NUMBER_PATTERN)) for name in numeric_columns)
    check_results = read_as_strings(numeric_columns).agg(*checks).first()
    return read_as_strings(
        [
            name
            for name, is_number in zip(numeric_columns, check_results)
            if not is_number
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header row, replacing the previous output."""
    with new_version(df.sparkSession, path) as version_dir:
        df.write.options(**_CSV_WRITE_OPTIONS).csv(version_dir)


def write_dated_snapshot(df: DataFrame, prefix: str, run_date: date) -> str:
    """Write a CSV snapshot suffixed with the run date and return its path."""
    path = f"{prefix}_{run_date.isoformat()}"
    write_csv(df, path)
    return path


def write_csv_partitions(
    df: DataFrame, path: str, partition_by: str, order_by: Sequence[str]
) -> None:
    """Write sorted CSV partitioned by a column, replacing only the partitions present in ``df``.

    A large partition spans multiple files; reading them in filename order preserves the sort.
    Use :func:`~tablecraft.sources.versions.list_current_partitions` to list the partitions.
    """
    with new_version(df.sparkSession, path, partitioned=True) as version_dir:
        write_sorted_partitions(df, version_dir, partition_by, order_by)


def write_sorted_partitions(
    df: DataFrame, version_dir: str, partition_by: str, order_by: Sequence[str]
) -> None:
    """Write partitions like :func:`write_csv_partitions`, into a version opened by the caller."""
    sort_columns = cols([partition_by, *order_by])
    # Break ties on the input partition ID so that even duplicate rows are spread across tasks.
    repartitioned_df = df.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*sort_columns, "_origin")
    writer = (
        repartitioned_df.drop("_origin")
        .sortWithinPartitions(*sort_columns)
        .write.partitionBy(partition_by)
    )
    writer.options(**_CSV_WRITE_OPTIONS).csv(version_dir)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, replacing the previous output, and return the written rows."""
    with new_version(df.sparkSession, path) as version_dir:
        df.write.parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`store_table`."""
    return spark.read.parquet(get_current_version(spark, path))


@dataclass(frozen=True)
class DataFile:
    """A dataset identified by its path and format. The format is validated on construction."""

    path: str
    format: str
    schema: StructType | str | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown file format {self.format!r}; use one of {FORMATS}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset. For CSV and JSON, empty strings and ``NA`` become null."""
        if self.format == "csv":
            return read_csv(spark, self.path, self.schema)
        df = spark.read.load(
            get_current_version(spark, self.path), self.format, self.schema
        )
        if self.format == "parquet":
            return df
        null_mapping = dict.fromkeys(NULL_STRINGS)
        return df.withColumns(
            {name: recode(name, null_mapping) for name in columns_matching(df, TEXT)}
        )

    def write(self, df: DataFrame) -> None:
        """Replace the contents of the dataset with ``df``."""
        if self.format == "csv":
            write_csv(df, self.path)
        else:
            with new_version(df.sparkSession, self.path) as version_dir:
                df.write.save(version_dir, self.format)


def read_and_union(spark: SparkSession, files: Iterable[DataFile]) -> DataFrame:
    """Read the datasets and union them by column name, regardless of column order."""
    return union_all(file.read(spark) for file in files)


def load_train_test(
    spark: SparkSession, train: DataFile, test: DataFile, origin: str
) -> DataFrame:
    """Union the training and test sets, tagging rows ``train`` or ``test`` in column ``origin``."""
    return union_tagged({"train": train.read(spark), "test": test.read(spark)}, origin)
