"""Global positions, positions within groups, and runs of equal neighbours.

A DataFrame has no row order, so ordered results carry their position as a
column.  A window ``row_number()`` over the whole data would move every row
into one task; instead:

1. the rows are range-sorted in parallel (``orderBy``) on the order keys plus
   a per-row spreading key, so even a value held by a third of all rows is
   split over many tasks;
2. the sorted rows are checkpointed to the shared checkpoint folder, which
   fixes their partitioning and cuts the lineage (a lost executor re-reads the
   checkpoint instead of re-sorting);
3. each partition's row count is aggregated (one row per partition), turned
   into running offsets, and broadcast back - its size is bounded by the
   partition count, not by the data;
4. a row's position is its partition's offset plus its index inside the
   partition.

Positions inside groups count from the start of the group's rows in the same
partition; a summary with one row per partition adds the rows of a group that
reaches in from earlier partitions.  A hot group thus stays spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.sources.workspace import checkpoint_root

ColumnOrName = Column | str

_PID = "__tl_pid"
_IDX = "__tl_idx"
_SPREAD = "__tl_spread"
_OFFSET = "__tl_offset"


def _as_col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _placed(df: DataFrame, order_by: list[ColumnOrName], pos: str) -> DataFrame:
    """Sorted, checkpointed rows with ``pos`` plus their partition and index.

    Keeps ``_PID`` (partition of the sorted data) and ``_IDX`` (increasing
    within a partition, in sort order) for callers that work per partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [_as_col(c) for c in order_by]
    spread = df.withColumn(_SPREAD, F.monotonically_increasing_id())
    sorted_rows = spread.orderBy(*keys, F.col(_SPREAD)).drop(_SPREAD)
    sorted_rows = sorted_rows.checkpoint(eager=True)

    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_IDX),
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__tl_n"))
    offsets = counts.select(_PID, _running_before(F.col("__tl_n")).alias(_OFFSET))
    # One row per partition of the sorted data: a bounded broadcast.
    placed = tagged.join(F.broadcast(offsets), _PID)
    local_index = F.col(_IDX) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return placed.withColumn(pos, F.col(_OFFSET) + local_index + F.lit(1)).drop(_OFFSET)


def _running_before(value: Column) -> Column:
    """Sum of ``value`` over all earlier partitions (one row per partition)."""
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(running), F.lit(0))


def with_positions(df: DataFrame, order_by: list[ColumnOrName], pos: str = "pos") -> DataFrame:
    """Add ``pos``: the 1-based position of each row in ``order_by`` order.

    Rows equal on every order key get consecutive positions in an arbitrary
    but fixed order.  ``order_by`` may hold columns or sort expressions such
    as ``F.col("n").desc()``.  Every column of ``df`` is sorted and
    checkpointed, so select the needed columns first.
    """
    return _placed(df, order_by, pos).drop(_PID, _IDX)


def with_group_positions(
    df: DataFrame,
    group_by: list[str],
    order_by: list[ColumnOrName],
    pos: str = "pos",
) -> DataFrame:
    """Add ``pos``: the 1-based position of each row inside its group.

    Equivalent to ``row_number() OVER (PARTITION BY group_by ORDER BY
    order_by)`` but without putting a whole group into one task.
    """
    placed = _placed(df, [*group_by, *order_by], "__tl_gpos")
    group = F.struct(*group_by)
    # Where the group of each partition's last row began: the first position of
    # that group in its partition, or further back if it fills whole partitions.
    edges = placed.groupBy(_PID).agg(
        F.min_by(group, _IDX).alias("__tl_head"),
        F.max_by(group, _IDX).alias("__tl_tail"),
        F.min("__tl_gpos").alias("__tl_from"),
    )
    tails = placed.join(F.broadcast(edges), _PID).where(group.eqNullSafe(F.col("__tl_tail")))
    tail_starts = tails.groupBy(_PID).agg(F.min("__tl_gpos").alias("__tl_tail_from"))
    earlier = Window.orderBy(_PID)
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data from here on.
    chained = edges.join(tail_starts, _PID).withColumn(
        "__tl_reached", F.lag("__tl_tail").over(earlier).eqNullSafe(F.col("__tl_head")) & F.lag(_PID).over(earlier).isNotNull()
    )
    whole = F.col("__tl_reached") & (F.col("__tl_tail_from") == F.col("__tl_from"))
    begun = F.last(F.when(~whole, F.col("__tl_tail_from")), ignorenulls=True).over(before)
    heads = chained.select(_PID, "__tl_head", F.when(F.col("__tl_reached"), begun).alias("__tl_begun"))
    rows = placed.join(F.broadcast(heads), _PID)
    own = F.min("__tl_gpos").over(Window.partitionBy(_PID, *group_by).orderBy(_IDX))
    start = F.when(group.eqNullSafe(F.col("__tl_head")), F.coalesce("__tl_begun", own)).otherwise(own)
    return rows.withColumn(pos, F.col("__tl_gpos") - start + F.lit(1)).select(*df.columns, pos)


def with_last_before(df: DataFrame, group_by: list[str], order_by: list[ColumnOrName], value: str) -> DataFrame:
    """Fill nulls in ``value`` with the last value before them in their group, in ``order_by`` order.

    This is an as-of join once both sides are put into one table: rows that
    look for a value have none of their own.  Equivalent to a running ``last``
    that ignores nulls, but without putting a whole group into one task: rows
    are range-sorted, and each sorted partition starts from the last value that
    the partitions before it hold.
    """
    placed = _placed(df, [*group_by, *order_by], "__tl_pos")
    found = F.when(F.col(value).isNotNull(), F.struct(F.struct(*group_by).alias("group"), F.col(value).alias("value")))
    ends = placed.groupBy(_PID).agg(F.max_by(found, F.when(F.col(value).isNotNull(), F.col(_IDX))).alias("__tl_end"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: a bounded broadcast.
    carried = ends.select(_PID, F.last("__tl_end", ignorenulls=True).over(earlier).alias("__tl_carried"))
    within = Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = placed.join(F.broadcast(carried), _PID)
    rows = rows.withColumn("__tl_last", F.coalesce(F.last(found, ignorenulls=True).over(within), "__tl_carried"))
    own = F.col("__tl_last.group").eqNullSafe(F.struct(*group_by))
    return rows.withColumn(value, F.when(own, F.col("__tl_last.value"))).select(*df.columns)


def runs_of_equal_neighbours(
    df: DataFrame,
    order_by: list[ColumnOrName],
    key: str,
    value: str,
    run_id: str = "run_id",
    count: str | None = None,
) -> DataFrame:
    """Summarize maximal stretches of consecutive rows with the same ``key``.

    Rows are taken in ``order_by`` order (ties in any order).  Each run
    becomes one row ``run_id, key, n, lo, hi``: its 1-based number, its key,
    its row count and the smallest and largest ``value``.  ``count`` names a
    column that says for how many equal rows a row stands.

    The rows are range-sorted and checkpointed once.  Inside each sorted
    partition a window compares every row with the one before it; the first
    row of a partition is compared with the last key of the previous
    non-empty partition, taken from a summary with one row per partition.
    Runs are numbered by running counts of run starts (within the partition,
    plus the starts of all earlier partitions), and a run that crosses a
    partition boundary is put back together by a final aggregate on its
    number.  No window or group ever spans more than one sorted partition.
    """
    rows_of = F.lit(1) if count is None else F.col(count)
    placed = _placed(df.select(key, value, rows_of.cast("bigint").alias("__tl_rows")), order_by, "__tl_pos")
    within = Window.partitionBy(_PID).orderBy(_IDX)
    last_keys = placed.groupBy(_PID).agg(F.max_by(key, _IDX).alias("__tl_last"))
    previous = last_keys.select(
        _PID,
        F.lag("__tl_last").over(Window.orderBy(_PID)).alias("__tl_prev_part"),
        F.lag(_PID).over(Window.orderBy(_PID)).isNotNull().alias("__tl_has_prev"),
    )
    # One row per partition: a bounded broadcast.
    rows = placed.join(F.broadcast(previous), _PID)
    first_here = F.lag(F.lit(1)).over(within).isNull()
    prev_key = F.lag(key).over(within)
    starts = F.when(
        first_here,
        ~F.col("__tl_has_prev") | ~F.col(key).eqNullSafe(F.col("__tl_prev_part")),
    ).otherwise(~F.col(key).eqNullSafe(prev_key))
    flagged = rows.withColumn("__tl_start", starts.cast("int"))
    local = flagged.withColumn(
        "__tl_local",
        F.sum("__tl_start").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    pieces = (
        local.groupBy(_PID, "__tl_local")
        .agg(
            F.first(key).alias(key),
            F.sum("__tl_rows").alias("n"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
        )
        .checkpoint(eager=True)
    )
    started = pieces.groupBy(_PID).agg(F.max("__tl_local").alias("__tl_s"))
    offsets = started.select(_PID, _running_before(F.col("__tl_s")).alias(_OFFSET))
    numbered = pieces.join(F.broadcast(offsets), _PID).withColumn(
        run_id, F.col(_OFFSET) + F.col("__tl_local")
    )
    return numbered.groupBy(run_id).agg(
        F.first(key).alias(key),
        F.sum("n").alias("n"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )


def top_rows(df: DataFrame, order_by: list[ColumnOrName], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k in ``rank``.

    Spark plans ``orderBy(...).limit(k)`` as a per-task top-k followed by one
    merge of at most ``k`` rows per task, so only ``k`` rows per task move.
    """
    keys = [_as_col(c) for c in order_by]
    head = df.orderBy(*keys).limit(k)
    # At most k rows: a window over them is one small task.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*keys)).cast("bigint"))


def top_rows_per_group(df: DataFrame, group_by: list[str], order_by: list[ColumnOrName], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered 1..k in ``rank``.

    Spark keeps only ``k`` rows per group and task before the shuffle, so a
    group of any size is cut down where its rows lie.
    """
    place = F.row_number().over(Window.partitionBy(*group_by).orderBy(*[_as_col(c) for c in order_by]))
    return df.withColumn(rank, place).where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("bigint"))
