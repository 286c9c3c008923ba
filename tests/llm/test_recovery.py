"""Test that the pipeline produces the same tokens after shuffle file loss or an interrupted run."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from tests.support import assert_rows, losing_shuffles


@pytest.fixture(scope="module")
def corpus_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def undisturbed(spark, corpus_dir):
    return corpus_pipeline.run(spark, corpus_dir).collect()


def test_shuffle_file_loss_does_not_change_output(spark, corpus_dir, undisturbed):
    with losing_shuffles(spark, every_jobs=5):
        assert_rows(corpus_pipeline.run(spark, corpus_dir), undisturbed)


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, undisturbed, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.resume(spark, corpus_dir, str(tmp_path))

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert_rows(corpus_pipeline.resume(spark, corpus_dir, str(tmp_path)), undisturbed)


def test_checkpoint_is_reused_only_when_upstream_stages_match(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def make_stage(name):
        return name, lambda spark, docs, sf_dir: docs.withColumn(name, lit(1))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    for skip, expected_cols in [([], {"first", "second"}), (["first"], {"second"})]:
        result = corpus_pipeline.resume(spark, corpus_dir, str(tmp_path), skip=skip)
        assert {"first", "second"} & set(result.columns) == expected_cols
    with pytest.raises(ValueError, match="third"):
        corpus_pipeline.run(spark, corpus_dir, skip=["third"])
