"""The ``holdfast`` logger, on which jobs say where their tables went and what they found."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("holdfast")


def log_table(title: str, summary: DataFrame) -> None:
    """Log every row of a summary at level INFO. Nothing is computed if that level is off."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s:", title)
        for row in summary.toLocalIterator():
            logger.info(
                "  %s",
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
