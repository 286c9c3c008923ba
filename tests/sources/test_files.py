import csv
import os
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import input_file_name, raise_error, spark_partition_id

from tablecraft.errors import SchemaError
from tablecraft.sources import files
from tablecraft.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_rows,
    make_raw_table,
    read_export,
    session_settings,
)

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '""x"',
    "end\\",
    "a\nb\r\nc",
    "a\rb",
    " ",
    " x ",
    "#1",
    "é𝔘",
    "text",
]


def test_csv_round_trips_edge_case_strings_numbers_and_timestamps(
    spark, table, tmp_path
):
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [
        (text, number, timestamp)
        for text in EDGE_CASE_STRINGS
        for number in (1e-7, NAN, -INF)
    ]
    source_df = table(
        [*rows, (None, None, None)], "text string, number double, at timestamp_ntz"
    )
    files.write_csv(source_df.repartition(3), f"{tmp_path}/out")
    assert_rows(files.read_csv(spark, f"{tmp_path}/out", source_df.schema), source_df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_empty_string_and_na_are_null_in_text_formats(
    spark, table, tmp_path, file_format
):
    data_file = files.DataFile(f"{tmp_path}/out", file_format, "id int, text string")
    data_file.write(table(enumerate(["", "NA", " NA", None]), data_file.schema))
    assert_rows(data_file.read(spark), [(0, None), (1, None), (2, " NA"), (3, None)])


def test_column_with_na_is_still_inferred_as_numeric(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"n,code\r\nNA,01_02\r\n1.5,03_01\r\n")
    loaded_df = files.read_csv(spark, f"{tmp_path}/in.csv")
    assert loaded_df.dtypes == [("n", "double"), ("code", "string")]
    assert_rows(loaded_df, [(None, "01_02"), (1.5, "03_01")])


def test_java_specific_numeric_literals_are_inferred_as_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_text("seat,hex,n.b\n12D,0x1p3,-1.5e3\n7F,2,\n")
    assert_rows(
        files.read_csv(spark, f"{tmp_path}/in.csv"),
        [("12D", "0x1p3", -1500.0), ("7F", "2", None)],
    )


def test_files_with_different_column_orders_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "2016.csv").write_text("a,b\n1,x\n")
    (tmp_path / "2017.csv").write_text("b,a\ny,2\n")
    yearly_files = [
        files.DataFile(f"{tmp_path}/{year}.csv", "csv") for year in (2016, 2017)
    ]
    assert_rows(files.read_and_union(spark, yearly_files), [(1, "x"), (2, "y")])


@pytest.fixture
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        yield


def write_reference_csv(path, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "text"), *rows])


@pytest.mark.parametrize("schema", [None, "id int, text string"])
def test_only_files_without_multiline_values_are_split(
    spark, tmp_path, small_splits, schema
):
    single_line_values = [
        text for text in EDGE_CASE_STRINGS if len(text.splitlines()) == 1
    ]
    single_line_rows = list(
        enumerate([*single_line_values * 200, 'long "quote", ' * 50_000])
    )
    multiline_rows = [
        *single_line_rows[:1_500],
        (-1, "first\n7,second"),
        *single_line_rows[1_500:-1],
    ]
    write_reference_csv(tmp_path / "plain file.csv", single_line_rows)
    write_reference_csv(tmp_path / "broken file.csv", multiline_rows)
    loaded_df = files.read_csv(spark, str(tmp_path), schema)
    assert_rows(loaded_df, single_line_rows + multiline_rows)
    file_partitions = (
        loaded_df.select(input_file_name(), spark_partition_id()).distinct().collect()
    )
    tasks_per_file = Counter(file.rpartition("/")[2][:5] for file, _ in file_partitions)
    assert tasks_per_file["broke"] == 1 and tasks_per_file["plain"] > 5


@pytest.mark.parametrize(
    "header, row",
    [("a,b,c\n", ('5" pipe', "x\ny", '6"')), ("a\n", (" ",))],
    ids=["stray quotes that make each line's count even", "a value of one space"],
)
def test_falls_back_to_multiline_mode_when_line_parsing_is_unsafe(
    spark, tmp_path, small_splits, header, row
):
    line = ",".join(f'"{value}"' if "\n" in value else value for value in row)
    (tmp_path / "in.csv").write_text(header + f"{line}\n" * 2_000)
    assert_rows(files.read_csv(spark, f"{tmp_path}/in.csv"), [row] * 2_000)


def test_external_readers_see_only_current_rows_after_reruns(spark, table, tmp_path):
    def export(*rows):
        df = table(rows, "id int, month string")
        files.write_csv(df, f"{tmp_path}/whole")
        files.write_csv_partitions(df, f"{tmp_path}/monthly", "month", ["id"])

    export((1, "a"), (2, "b: c"), (3, "b: c"), (5, "d"))
    export((4, "b: c"), (6, "e"))
    failing_df = spark.range(1).selectExpr(
        "raise_error('stopped') IS NULL AS id", "'a' AS month"
    )
    with pytest.raises(Exception, match="stopped"):
        files.write_csv_partitions(failing_df, f"{tmp_path}/monthly", "month", ["id"])
    assert read_export(tmp_path / "whole").id.tolist() == [4, 6]
    assert read_export(tmp_path / "monthly").id.tolist() == [1, 4, 5, 6]
    assert_rows(files.read_csv(spark, f"{tmp_path}/monthly"), [(1,), (4,), (5,), (6,)])


def test_unsupported_format_raises_before_any_read():
    with pytest.raises(ValueError, match="xlsx"):
        files.DataFile("nowhere", "xlsx")


def test_snapshot_overwrites_only_the_same_date(spark, tmp_path):
    first_path = files.write_dated_snapshot(
        spark.range(1), f"{tmp_path}/s", date(2024, 1, 1)
    )
    files.write_dated_snapshot(spark.range(5), f"{tmp_path}/s", date(2024, 1, 2))
    second_path = files.write_dated_snapshot(
        spark.range(2), f"{tmp_path}/s", date(2024, 1, 2)
    )
    assert second_path.endswith("s_2024-01-02")
    assert [
        files.read_csv(spark, path).count() for path in (first_path, second_path)
    ] == [1, 2]


@pytest.mark.parametrize("write", [files.write_csv, files.store_table])
def test_unmanaged_directory_is_never_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_rerun_commits_atomically_and_keeps_previous_version(spark, tmp_path):
    path = f"{tmp_path}/out"
    first_version_df = files.store_table(spark.range(1), path)
    with pytest.raises(Exception, match="stopped"):
        files.store_table(spark.range(2).filter(raise_error("stopped").isNull()), path)
    assert files.load_table(spark, path).count() == 1
    files.store_table(spark.range(3), path)
    assert (first_version_df.count(), files.load_table(spark, path).count()) == (1, 3)


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    blocks_df = make_raw_table(spark, "housing_blocks", [{"block_id": 1}])
    invalid_df = blocks_df.drop("latitude").withColumn(
        "longitude", blocks_df.longitude.cast("string")
    )
    invalid_df.write.parquet(f"{tmp_path}/housing_blocks.parquet")
    with pytest.raises(
        SchemaError, match="longitude is string, not double; latitude is missing"
    ):
        read_table(spark, str(tmp_path), "housing_blocks")
