import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tablecraft.llm.extraction import extract_text
from tablecraft.llm.jobs import load_tokenizer, read_corpus_table
from tablecraft.llm.language import fit_languages, identify_languages
from tablecraft.llm.line_rules import apply_line_rules
from tablecraft.llm.sharding import assign_shards
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, read_sample_rows
from tests.support import assert_rows

# Internal column names (one with different casing) and names that need quoting.
CONFLICTING_COLUMNS = """text_hash node hash bucket slot words removed firsts bytes place host wrapper decoded
    has_letter component Hash _lane _other_0 _found_id a.b `odd`""".split()


def test_removes_injected_defects_and_preserves_clean_texts(
    spark, table, sample_dir, tmp_path
):
    for name in ("labels", "benchmark"):
        read_corpus_table(spark, sample_dir, name).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    rng = random.Random(16)
    benchmark_texts = [
        text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    vocabulary = " ".join(benchmark_texts).split()
    first, second, third, fourth, passage = (
        " ".join(rng.choices(vocabulary, k=size)) for size in (300, 300, 300, 300, 60)
    )
    injected_texts = {
        -9: f"{fourth} {max(benchmark_texts, key=len)}",
        -8: first,
        -7: first,
        -6: f"{first} too",
        -5: f"{second}\n{passage}",
        -4: f"{third} {passage}",
        -3: "BUY!! NOW!! " * 50,
    }
    docs = read_corpus_table(spark, sample_dir, "documents")
    injected_df = table(
        [(n, text, "en", "s", len(text)) for n, text in injected_texts.items()],
        docs.schema,
    )
    docs.union(injected_df).write.parquet(f"{tmp_path}/documents.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.dtypes[:5] == docs.dtypes
    rows = result.collect()
    tokenizer = load_tokenizer()
    retained_texts = {row.doc_id: row.text for row in rows if row.doc_id < 0}
    assert retained_texts == {-8: first, -5: injected_texts[-5], -4: f"{third} "}
    assert len(rows) > 0.6 * docs.count()
    for row in rows:
        assert row.lossless and tokenizer.decode(row.token_ids) == row.text.encode()
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_steps_handle_edge_cases_and_preserve_extra_columns(
    spark, table, data_dir, rows
):
    extra_cols = [lit("own").alias(name) for name in CONFLICTING_COLUMNS]
    null_cols = [
        lit(None).cast("string").alias(name) for name in ("lang", "source", "url")
    ]
    docs = table(rows, DOCS_SCHEMA).select(
        "*", col("text").alias("html"), *null_cols, *extra_cols
    )
    steps = [
        assign_shards,
        apply_line_rules,
        extract_text,
        lambda df: identify_languages(df, fit_languages(df)),
        *(
            lambda df, stage=stage: stage(spark, df, f"{data_dir}/sf0.001")
            for _, stage in corpus_pipeline.STAGES
        ),
    ]

    def check_step(step):
        result = step(docs)
        assert set(result.dtypes) >= set(docs.dtypes)
        output_rows = result.collect()
        assert bool(output_rows) == bool(rows)
        assert {(row.doc_id, row.html) for row in output_rows} <= set(rows)
        assert all(
            row[name] == "own" for row in output_rows for name in CONFLICTING_COLUMNS
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_step, steps))


def test_all_stages_process_long_texts_without_truncation(spark, table, sample_dir):
    rng = random.Random(18)
    benchmark_texts = [
        text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    vocabulary = " ".join(benchmark_texts).split()
    prefix, suffix = (
        " ".join(rng.choices(vocabulary, k=size)) for size in (40_000, 20_000)
    )
    full_text = f"{prefix} {suffix}"
    # Stage name -> (input texts, expected output texts).
    cases = {
        "quality_classifier": ([prefix, prefix + " BUY!! NOW!!" * 200_000], [prefix]),
        "minhash_near_dedup": (
            [prefix, full_text, f"{full_text} too"],
            [prefix, full_text],
        ),
        "suffix_array_dedup": (
            [full_text, f"Own words:{suffix[-500:]}"],
            [full_text, "Own words:"],
        ),
        "benchmark_decontamination": (
            [full_text, f"{full_text} {max(benchmark_texts, key=len)}"],
            [full_text],
        ),
        "byte_bpe": ([full_text], [full_text]),
    }

    def check_stage(name, stage):
        inputs, expected = cases[name]
        result = stage(spark, table(enumerate(inputs), DOCS_SCHEMA), sample_dir)
        rows = result.orderBy("doc_id").collect()
        assert [(len(row.text), row.text in expected) for row in rows] == [
            (len(t), True) for t in expected
        ]
        return rows

    with ThreadPoolExecutor(5) as pool:
        *_, (tokenized,) = pool.map(check_stage, *zip(*corpus_pipeline.STAGES))
    assert load_tokenizer().decode(tokenized.token_ids) == full_text.encode()


def test_tokenize_overwrites_conflicting_columns(spark, table, sample_dir):
    docs = table([(1, "a few words"), (2, None)], DOCS_SCHEMA)
    conflicting_df = docs.withColumns(
        dict.fromkeys(["token_ids", "N_Tokens", "lossless"], lit("own"))
    )
    expected, actual = (
        corpus_pipeline.tokenize(spark, df, sample_dir) for df in (docs, conflicting_df)
    )
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, expected)
