"""Reusable operators: reject rules, positions and runs, merges."""

from tallyline.operators.ordering import (
    runs_of_equal_neighbours,
    top_rows,
    top_rows_per_group,
    with_group_positions,
    with_last_before,
    with_positions,
)
from tallyline.operators.quality import fail_on, fail_on_rejects, quarantine, reject_counts

__all__ = [
    "fail_on",
    "fail_on_rejects",
    "quarantine",
    "reject_counts",
    "runs_of_equal_neighbours",
    "top_rows",
    "top_rows_per_group",
    "with_group_positions",
    "with_last_before",
    "with_positions",
]
