"""Helpers that prevent Catalyst from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(expr: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(expr)`, evaluating `expr` once no matter how often `function` references it."""
    return F.transform(F.array(expr), function)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive projection so that downstream filters reuse its result instead of recomputing it.

    Catalyst inlines projected expressions into every filter it pushes down, but a generator blocks the pushdown.
    """
    return F.explode(F.array(expr))
