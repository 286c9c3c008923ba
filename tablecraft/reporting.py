"""Log summary tables from running jobs to the ``tablecraft`` logger."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame

logger = logging.getLogger("tablecraft")

MAX_LOGGED_ROWS = 100


def log_summary(title: str, summary: DataFrame) -> None:
    """Log a summary table, such as one with a row per column, fold or split."""
    rows = summary.take(MAX_LOGGED_ROWS + 1)
    preview_pdf = pd.DataFrame(
        rows[:MAX_LOGGED_ROWS], columns=summary.columns, dtype=object
    )
    truncation_marker = "\n..." if len(rows) > MAX_LOGGED_ROWS else ""
    logger.info(
        "%s\n%s%s",
        title,
        preview_pdf.to_string(index=False) if rows else "(no rows)",
        truncation_marker,
    )
