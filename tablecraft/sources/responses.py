"""Validate ingested HTTP responses and parse their JSON bodies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablecraft.functions.conditions import case_when, lookup
from tablecraft.functions.documents import json_kind, parse_array, parse_object
from tablecraft.operators.columns import with_columns_no_pushdown

STATUS_OK = 200
PARSED_COLUMN = "parsed"


@dataclass(frozen=True)
class Feed:
    """A feed whose response body is a JSON object, or array of objects, with the given schema."""

    name: str
    schema: str
    is_array: bool

    def usable(self, responses_df: DataFrame) -> DataFrame:
        """Return this feed's successful, well-formed responses."""
        is_successful = (col("feed") == self.name) & (col("status_code") == STATUS_OK)
        return responses_df.filter(is_successful & (json_kind("body") == self.kind))

    def rejected(self, responses_df: DataFrame) -> DataFrame:
        """Return this feed's failed or malformed responses, with the reason in ``verdict``."""
        feed_df = responses_df.filter(col("feed") == self.name)
        return with_columns_no_pushdown(feed_df, {"verdict": verdict([self])}).filter(
            col("verdict") != PARSED_COLUMN
        )

    @property
    def kind(self) -> str:
        """The expected top-level JSON type of the response body."""
        return "array" if self.is_array else "object"

    @property
    def payload(self) -> Column:
        """The parsed body of a valid response."""
        return (parse_array if self.is_array else parse_object)("body", self.schema)


def verdict(feeds: Sequence[Feed]) -> Column:
    """Classify a response as ``failed``, ``unknown_feed``, ``malformed`` or ``parsed``."""
    expected_kind = lookup("feed", {feed.name: feed.kind for feed in feeds})
    return case_when(
        [
            (~col("status_code").eqNullSafe(STATUS_OK), "failed"),
            (expected_kind.isNull(), "unknown_feed"),
            (json_kind("body") == expected_kind, PARSED_COLUMN),
        ],
        default="malformed",
    )
