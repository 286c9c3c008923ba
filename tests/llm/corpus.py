"""Small synthetic corpora for the tests."""

from __future__ import annotations

import hashlib
import random

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"

# Null, empty, blank, very short and non-Latin text, unusual whitespace, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x"),
    (9005, "Straße İstanbul 日本語 🙂\x00\x1c\x85 end"),
    (9006, "twice the very same row"),
    (9006, "twice the very same row"),
    (None, "a row that has no id"),
    (-(2**63), "lowest id"),
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Return a string of random words, some ending in a capital, accented letter or period."""
    suffixes = ["", "", "", "é", "X", "."]
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(
        f"w{word_id:x}{suffixes[word_id % len(suffixes)]}" for word_id in word_ids
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(32):x}"
    return " ".join(words)


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest, in the same format as Spark's ``sha2``."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read columns of a sample table without Spark."""
    arrow_table = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
