"""Optimizer barriers that prevent expensive expressions from being evaluated repeatedly per row.

Predicate pushdown inlines projected expressions into the filter, so each filter on a parsed value
would parse the text again. Filters cannot be pushed through a generator, and a generator that
emits exactly one row has no other effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project the named `columns` in a `select`, blocking pushdown of downstream filters."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]
