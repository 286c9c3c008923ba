import random

import pytest
import tiktoken

from tablecraft.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from tablecraft.llm.jobs import load_tokenizer, token_digests
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
    sha256,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def in_one_go(tokenizer):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": tokenizer.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **encoding_kwargs).encode_ordinary


@pytest.mark.parametrize("section_chars", [1, 2, 7])
def test_chunked_encoding_matches_unchunked(tokenizer, in_one_go, section_chars):
    rng = random.Random(11)
    chunked_tokenizer = Tokenizer(tokenizer.ranks, section_chars)
    fragments = [*" \n\t\r\x1c\x85\xa0 ​'!é日", "   ", "\n\n", "'s", "the", "42"]
    for _ in range(2_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert chunked_tokenizer.encode(text) == in_one_go(text), text


def test_long_whitespace_run_round_trips(tokenizer):
    text = "a" + " " * 1_100_000 + "b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_encodes_and_decodes_edge_case_rows(table, tokenizer, in_one_go):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|>"),
        (2, generate_text(random.Random(12), 60_000)),
    ]
    round_trip_df = decode_tokens(
        encode_texts(table(rows, DOCS_SCHEMA), tokenizer), tokenizer
    )
    assert_rows(
        round_trip_df,
        [
            (doc_id, text, in_one_go(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_token_ids_decode_to_raw_bytes(table, tokenizer):
    tokens_df = table([([tokenizer.ranks[b"\xf0"]],), (None,)], "token_ids array<int>")
    assert_rows(
        decode_tokens(tokens_df, tokenizer).select("decoded"), [(b"\xf0",), (b"",)]
    )


def test_job_matches_tiktoken_on_sample_data(spark, sample_dir, in_one_go):
    expected = [
        (
            doc_id,
            len(token_ids := in_one_go(text)),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows(token_digests(spark, sample_dir), expected)
