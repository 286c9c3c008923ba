"""Byte-level BPE with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tablecraft.llm.frames import append_columns, uses_columns
from tablecraft.llm.ragged import RaggedArray

# Merges stay within these pre-tokens: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_SECTION_CHARS = 2**15

# Exclude four separator control characters that are whitespace in Python but not in tiktoken.
_SPACE = r"[^\S\x1c-\x1f]"
# Splitting at the start of a whitespace run is safe: no pre-token spans it or looks ahead past it.
_SAFE_BOUNDARY = re.compile(rf"(?<!{_SPACE}){_SPACE}")


class Tokenizer:
    """Encodes text of any length, producing the same tokens as a single tiktoken call.

    Long texts are encoded in sections of about ``section_chars`` characters, split only at
    ``SPLIT_PATTERN`` pre-token boundaries. There are no special tokens.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], section_chars: int = DEFAULT_SECTION_CHARS
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self.ranks = dict(ranks)
        self.section_chars = section_chars
        self._long_space = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{section_chars + 1},}}")

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Tokenizer:
        """Load a file with one base64 token and rank per line. Only the driver reads the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        if len(text) <= self.section_chars:
            return self._splitting.encode_ordinary(text)
        ids, offset = [], 0
        # The pattern's lookahead overflows tiktoken's stack on a very long whitespace run. Such a
        # run is a single pre-token, except that its last character belongs to any following text.
        for match in self._long_space.finditer(text):
            end = match.end() - (match.end() < len(text))
            ids += self._encode_sections(text[offset : match.start()])
            ids += self._unsplit.encode_ordinary(text[match.start() : end])
            offset = end
        ids += self._encode_sections(text[offset:])
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to raw bytes, which may not end on a character boundary."""
        return self._splitting.decode_bytes(ids)

    def _encode_sections(self, text: str) -> Iterator[int]:
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self.section_chars)
            end = boundary.start() if boundary else len(text)
            yield from self._splitting.encode_ordinary(text[start:end])
            start = end

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


@uses_columns("text")
def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, the ``decoded`` bytes.

    Rows are encoded independently, so document ids and duplicates have no effect and there is no
    shuffle. Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD.
    """

    def encode(texts: pa.Array) -> list[list]:
        ids = [tokenizer.encode(text) for text in RaggedArray.of_bytes(texts).strings()]
        return [ids, [tokenizer.decode(row) for row in ids]] if round_trip else [ids]

    added_schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return append_columns(docs, ["text"], encode, added_schema)


@uses_columns("token_ids")
def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null arrays decode to empty bytes."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        rows = RaggedArray.of_lists(ids)
        return pa.array([tokenizer.decode(row.tolist()) for row in rows], pa.binary())

    return df.withColumn("decoded", decode("token_ids"))
