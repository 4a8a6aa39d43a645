"""Optimizer barriers for expensive per-row expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a generator, an optimizer barrier.

    Predicates cannot be pushed below a generator's output, so expensive
    expressions computed underneath (address parsing, JSON parsing) run once
    per row there and are not copied into filters the optimizer derives
    further up, such as the null checks it infers from join keys.  The
    generator is code-generated and keeps rows in place (no shuffle).
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
