import random
import re

import pytest

from tablecraft.llm import bloom
from tablecraft.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tablecraft.llm.jobs import benchmark_overlap
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import assert_matches_sql, assert_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


@pytest.mark.parametrize("filter_cells", [bloom.MAX_CELLS, 1])
def test_find_contamination_matches_brute_force_search(
    table, monkeypatch, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, size, 4))
        for item_id, size in enumerate([3, 4, 7, 9, 10, 11])
    ]
    passage = generate_text(rng, 30)
    items += [
        (20, passage),
        (20, passage),
        (21, passage),
        (22, None),
        (23, "?!"),
        (24, "LOWEST"),
    ]
    items += [(None, "very same")]
    docs = [(doc_id, generate_text(rng, rng.randrange(300), 4)) for doc_id in range(30)]
    docs += [(100 + i, text) for i, (_, text) in enumerate(items)]
    fragments = passage.split(" ")[:9], passage.split(" ")[9:18]
    docs += [
        (200, " ".join(fragments[0])),
        (200, " ".join(fragments[1])),
        (200, passage),
    ]
    docs += [
        (None, passage.replace(" ", "_\n")),
        (300, f"{generate_text(rng, 60_000)} {passage}"),
    ]
    docs += EDGE_CASE_ROWS
    result_df = find_contamination(table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA))
    assert_rows(result_df.drop("text_hash"), reference_contamination(docs, items))


def test_lower_overlap_threshold_detects_edited_passages(table):
    items_df = table([(1, "a b c d e f g h i j")], ITEMS_SCHEMA)
    docs_df = table(
        [(1, "z a b c d X f g h i j"), (2, "a b X d e f g X i j")], DOCS_SCHEMA
    )
    assert_rows(
        drop_contaminated(docs_df, items_df, OverlapConfig(min_percent=60)).select(
            "doc_id"
        ),
        [(2,)],
    )


def test_empty_benchmark_keeps_all_documents(table):
    assert_rows(
        drop_contaminated(table(EDGE_CASE_ROWS, DOCS_SCHEMA), table([], ITEMS_SCHEMA)),
        EDGE_CASE_ROWS,
    )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), "benchmark_overlap", sample_dir
    )
