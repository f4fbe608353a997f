"""Split each line once, however many columns and checks read its fields.

Spark pushes filters below projections and substitutes the projected
expressions into the filter.  A reject rule such as "fewer than 10 fields or
field 8 is not a number" would then re-split the line for every field it
reads: six splits per line for the traffic rules.  Producing the field array
from a one-row ``inline`` generator makes it a plain input column of
everything above it, so filters stay above the split and each line is split
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import split_fields

FIELDS = "__tl_f"


def with_fields(lines: DataFrame, keep: list[str], line: str = "line", sep: str = "\t",
                into: str = FIELDS) -> DataFrame:
    """``keep`` columns of ``lines`` plus ``into``: the split of ``line``."""
    array = split_fields(F.col(line), sep)
    return lines.select(*keep, F.inline(F.array(F.struct(array.alias(into)))))
