"""Reference columns whose names contain spaces, dots or other special characters."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


@lru_cache(maxsize=4096)
def _named(name: str) -> Column:
    """Return a backtick-quoted column, cached as each is immutable and costs a dozen JVM calls."""
    return F.col("`" + name.replace("`", "``") + "`")


def col(column: ColumnLike) -> Column:
    """Return the column with this literal name. A ``Column`` is returned unchanged."""
    return _named(column) if isinstance(column, str) else column


def cols(columns: Iterable[ColumnLike]) -> list[Column]:
    """Apply :func:`col` to each name or expression."""
    return [col(column) for column in columns]
