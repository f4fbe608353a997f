"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    Without this an array named inside a lambda is computed again for each element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def places(first: int, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))
