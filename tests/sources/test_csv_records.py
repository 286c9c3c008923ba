"""Tests for multiline CSV reads. All data is synthetic, and some is deliberately malformed."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tablecraft.sources.files import read_csv
from tests.support import assert_rows, get_physical_plan, session_settings

SCHEMA = "id int, `the note` string, other string"
NOTES = [
    "a",
    "a,b",
    'say "hi"',
    "two\nlines",
    '"\n"',
    "\n\n \n",
    '1,"x"\n2,y\n3,z',
    " é\\",
    None,
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    config_keys = [
        "files.maxPartitionBytes",
        "adaptive.coalescePartitions.minPartitionSize",
    ]
    with session_settings(spark, {f"spark.sql.{key}": "1000" for key in config_keys}):
        yield


def write(path, notes=NOTES):
    rng = random.Random(34)
    rows = [(n, rng.choice(notes), rng.choice(notes)) for n in range(700)]
    # This value is longer than one input split.
    rows[300] = (300, "end", notes[3] * 400)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("id", "the note", "other"), *rows]
        )
    return rows


def test_large_multiline_file_is_read_correctly_in_parallel(spark, tmp_path):
    rows = write(tmp_path / "notes.csv")
    loaded_df = read_csv(spark, str(tmp_path), SCHEMA)
    assert_rows(loaded_df, rows)
    partition_counts_df = loaded_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_counts_df.collect()) < len(rows) / 2


def test_malformed_records_and_single_line_files_match_multiline_mode(spark, tmp_path):
    write(tmp_path / "plain.csv", notes=[*NOTES[:3], "x"])
    write(path := tmp_path / "notes.csv")
    edge_case_records = b'\n7\nword,"a\nb",c\n8,NA,""\n9,a,b,c\n'
    path.write_bytes((path.read_bytes() + edge_case_records).replace(b"\n", b"\r\n"))
    loaded_df = read_csv(spark, str(tmp_path), SCHEMA)
    assert "from_csv" in get_physical_plan(loaded_df)
    assert_rows(loaded_df, read_csv(spark, str(tmp_path), SCHEMA, multiline=True))


@pytest.mark.parametrize(
    "line", [b'1,a 5" nail,b\n', b'1,"a\rb",c\n', b'1,"never closed\n']
)
def test_unsplittable_file_falls_back_to_multiline_mode(spark, tmp_path, line):
    write(path := tmp_path / "notes.csv")
    path.write_bytes(path.read_bytes() + line + b"2,d,e\n")
    loaded_df = read_csv(spark, str(path), SCHEMA)
    assert "from_csv" not in get_physical_plan(loaded_df)
    assert_rows(loaded_df, read_csv(spark, str(path), SCHEMA, multiline=True))


def test_header_schema_mismatch_is_rejected(spark, tmp_path):
    write(path := tmp_path / "notes.csv")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(path), "id int, other string, `the note` string").collect()
