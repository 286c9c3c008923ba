import random
import re
from collections import Counter

from tablecraft.llm.jobs import line_rule_verdicts
from tablecraft.llm.line_rules import LineRules, apply_line_rules, with_text_statistics
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def test_removes_boilerplate_and_rejects_depleted_documents(table):
    rng = random.Random(3)
    bodies = [generate_text(rng, 30) for _ in range(5)]
    notice = "All rights to this page are reserved by its owners in {}"
    rows = [
        (0, f"{notice.format(2020)}\n\n{bodies[0]}", "a"),
        (
            1,
            f"{bodies[1]}\n  {notice.format(1999).upper().replace(' ', chr(9))}\r",
            "a",
        ),
        (2, f"{notice.format(7)}\nhi", "a"),
        (3, f"{notice.format(7)}\n{bodies[3]}", "b"),
        *[(4, bodies[4], None)] * 3,
    ]
    result = apply_line_rules(table(rows, SOURCED_DOCS_SCHEMA))
    assert_rows(
        result.select("doc_id", "clean_text", "n_removed_lines", "base_failed", "kept"),
        [
            (0, f"\n{bodies[0]}", 1, False, True),
            (1, bodies[1], 1, False, True),
            (2, "hi", 1, False, False),
            (3, rows[3][1], 0, False, True),
            *[(4, bodies[4], 0, False, True)] * 3,
        ],
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Pandas", "Arrow")
    )


def test_keeps_lines_within_host_frequency_threshold(table):
    rows = [(n, "shared" if n < 3 else f"own {chr(97 + n)}", "a") for n in range(20)]
    result = apply_line_rules(
        table(rows, SOURCED_DOCS_SCHEMA), LineRules(max_line_percent=15)
    )
    assert result.where("n_removed_lines > 0").isEmpty()


def test_unrelated_documents_do_not_affect_boilerplate_removal(spark, table, tmp_path):
    rng = random.Random(5)
    footer = "All rights to this page are reserved by its owners and their heirs"
    texts_with_footer = [
        footer,
        *(f"{generate_text(rng, 30)}\n{footer}" for _ in range(3)),
    ]
    for num_unrelated in (0, 2_000):
        texts = texts_with_footer + [
            generate_text(rng, 30) for _ in range(num_unrelated)
        ]
        input_dir = f"{tmp_path}/{num_unrelated}"
        docs = table(
            [(n, text, "a") for n, text in enumerate(texts)], SOURCED_DOCS_SCHEMA
        )
        docs.write.parquet(f"{input_dir}/documents.parquet")
        result = line_rule_verdicts(spark, input_dir)
        assert_rows(
            result.where("n_removed_lines > 0").select("doc_id", "depleted"),
            [(0, True), (1, False), (2, False), (3, False)],
        )
        assert_matches_sql(result, "line_rule_verdicts", input_dir)


def test_boilerplate_detection_is_independent_of_host_size(table):
    footer = "All rights to this page are reserved by its owners and their heirs"
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    rows = [
        (n, footer if n < 3 else str(n).translate(digits_to_letters), str(size))
        for size in (3, 599, 600, 10_000)
        for n in range(size)
    ]
    depleted_df = apply_line_rules(table(rows, SOURCED_DOCS_SCHEMA)).where("depleted")
    assert_rows(
        depleted_df.select("doc_id", "text", "source"),
        [row for row in rows if row[0] < 3],
    )


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_text_statistics_match_reference(table, sample_dir):
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows]
    assert_rows(with_text_statistics(table(rows, DOCS_SCHEMA)).drop("text"), expected)


def test_job_matches_sql_on_edge_cases_and_repetitive_texts(
    spark, table, tmp_path, many_slices
):
    rng = random.Random(4)
    texts = [generate_text(rng, size, 3).replace("w0 ", "w0\n") for size in range(60)]
    texts += [
        "a a a a a",
        "a a a a a a",
        "x\n \n \nx\nx \n",
        generate_text(rng, 100_000, 30),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = table(
        [(*row, rng.choice(["a", "a", None])) for row in rows], SOURCED_DOCS_SCHEMA
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        line_rule_verdicts(spark, str(tmp_path)), "line_rule_verdicts", tmp_path
    )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        line_rule_verdicts(spark, sample_dir), "line_rule_verdicts", sample_dir
    )
