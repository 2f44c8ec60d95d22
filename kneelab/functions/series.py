"""Exact ordered operations over long series without putting a series in one task.

A plain ``Window.partitionBy(service).orderBy(time)`` sends every run of a
service to one task, and one hot service may hold a large share of all rows.
These helpers split each series into coarse blocks (for example one hour of
``wall_clock_time``), work inside each block in parallel, and carry what
crosses a block boundary through a small per-block table: one row per
(series, block), which grows with the time span, not with the row count.

* ``positions``       exact 1-based position of each row within its series
* ``running_sum``     exact running total in series order (``running_sums``: of several columns)
* ``fill_forward``    last present value at or before each row
* ``fill_backward``   first present value at or after each row
* ``halo_frame``      copies into each time block the few rows before and after
                      it, so a ``rowsBetween(-k, k)`` window is exact per block
* ``fill_both``       forward and backward fill in one pass

``block`` must be non-decreasing along the order within a series (a
truncated timestamp, a hash range, a coarse score band). ``sized_block`` makes
time blocks short enough for the busiest series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def _with_block(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumn(BLOCK, block)


def time_block(ts: str, seconds: int = 3600) -> Column:
    """Block id of a timestamp: whole multiples of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def sized_block(df: DataFrame, keys: Sequence[str], ts: str, rows: int = 1_000_000, seconds: int = 3600,
                weight: str | None = None) -> Column:
    """Block id of a timestamp, in blocks that hold about ``rows`` rows of one series at most.

    The busiest stretch of ``seconds`` decides: blocks are that long, or
    shorter in proportion to its rows, down to a millisecond. Its count is a subquery of
    the plan that uses the blocks, so nothing runs before. ``weight`` names
    a column of ``df`` with the number of rows that each of its rows stands for.
    """
    n = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(*keys, time_block(ts, seconds)).agg(n.alias("n"))
    parts = F.least(F.greatest(F.ceil(F.max("n") / F.lit(rows)), F.lit(1)), F.lit(seconds * 1000))
    width = counts.agg(F.coalesce(F.lit(seconds * 1_000_000) / parts, F.lit(1.0)).cast("long").alias("width"))
    return F.floor(F.unix_micros(F.col(ts)) / width.scalar()).cast("long")


def _block_offsets(counts: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Sum of ``value`` over all earlier blocks of the same series."""
    w = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
              out: str = "pos", counted: DataFrame | None = None) -> DataFrame:
    """Add the exact 1-based position of each row within ``keys``, in ``order``.

    ``order`` must break all ties so that positions are repeatable. With
    ``counted`` the blocks' sizes come from that table instead of a second
    pass over ``df``: each of its rows stands for ``n`` rows of one block, and
    it has ``keys`` and the columns that ``block`` reads.
    """
    d = _with_block(df, block)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(w).cast("long"))
    if counted is None:
        counts = d.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    else:
        counts = _with_block(counted, block).groupBy(*keys, BLOCK).agg(F.sum("n").alias("_n"))
    offsets = _block_offsets(counts, keys, "_n", "_off").select(*keys, BLOCK, "_off")
    return (d.join(offsets, [*keys, BLOCK], "inner")
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_local", "_off", BLOCK))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
                value: str, out: str, frame_end: int = 0) -> DataFrame:
    """Running total of ``value`` in order within ``keys``.

    ``frame_end=0`` includes the current row; ``-1`` sums only earlier rows.
    """
    return running_sums(df, keys, order, block, {out: value}, frame_end)


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
                 values: dict[str, str], frame_end: int = 0) -> DataFrame:
    """``running_sum`` of several columns at once; ``values`` maps each new column to the one it sums."""
    d = _with_block(df, block)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    d = d.withColumns({f"_local_{out}": F.coalesce(F.sum(value).over(w), F.lit(0)) for out, value in values.items()})
    totals = d.groupBy(*keys, BLOCK).agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(f"_t_{out}")
                                           for out, value in values.items()])
    for out in values:
        totals = _block_offsets(totals, keys, f"_t_{out}", f"_off_{out}")
    d = d.join(totals.drop(*[f"_t_{out}" for out in values]), [*keys, BLOCK], "inner")
    return d.withColumns({out: F.col(f"_off_{out}") + F.col(f"_local_{out}") for out in values}).drop(
        BLOCK, *[f"_{part}_{out}" for part in ("off", "local") for out in values])


def _fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
          value: str, out: str, forward: bool) -> DataFrame:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    d = _with_block(df, block)
    within = [c.asc() for c in cols] if forward else [c.desc() for c in cols]
    w = Window.partitionBy(*keys, BLOCK).orderBy(*within).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    when_present = F.when(F.col(value).isNotNull(), F.struct(*cols))
    pick = F.max_by if forward else F.min_by
    edge = d.groupBy(*keys, BLOCK).agg(pick(F.col(value), when_present).alias("_edge"))
    blocks = F.col(BLOCK).asc() if forward else F.col(BLOCK).desc()
    wb = Window.partitionBy(*keys).orderBy(blocks).rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.withColumn("_carry", F.last("_edge", ignorenulls=True).over(wb)).select(*keys, BLOCK, "_carry")
    return (d.join(carry, [*keys, BLOCK], "inner")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_local", "_carry", BLOCK))


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
                 value: str, out: str) -> DataFrame:
    """``out`` = the last non-NULL ``value`` at or before each row of its series."""
    return _fill(df, keys, order, block, value, out, forward=True)


def fill_backward(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
                  value: str, out: str) -> DataFrame:
    """``out`` = the first non-NULL ``value`` at or after each row of its series.

    Runs as a forward fill over the reversed order, so no frame ends at
    ``unboundedFollowing``.
    """
    return _fill(df, keys, order, block, value, out, forward=False)


def halo_frame(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
               before: int, after: int) -> DataFrame:
    """Add halo rows so that ``rowsBetween(-before, after)`` over ``partitionBy(*keys, BLOCK)`` is exact.

    The ``before`` rows that precede a block's first row are the last rows
    of earlier blocks, and each is within the last ``before`` rows of its own
    block; likewise the ``after`` rows following a block are among the first
    ``after`` rows of later blocks. So only those edge rows (at most
    ``before + after`` per block, a table that grows with the time span, not
    the row count) are ordered per series, and the neighbours of each
    block's first and last row are copied into the block. The result carries
    ``_blk`` and ``_home`` (False on copies); window over
    ``partitionBy(*keys, "_blk").orderBy(*order)`` and keep ``_home`` rows.
    """
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    d = _with_block(df, block)
    wa = Window.partitionBy(*keys, BLOCK).orderBy(*[c.asc() for c in cols])
    wd = Window.partitionBy(*keys, BLOCK).orderBy(*[c.desc() for c in cols])
    d = d.withColumn("_ra", F.row_number().over(wa)).withColumn("_rd", F.row_number().over(wd))
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in payload])
    we = Window.partitionBy(*keys).orderBy(*cols)
    edges = d.where((F.col("_ra") <= after) | (F.col("_rd") <= before))
    edges = edges.select(*keys, BLOCK, "_ra", "_rd",
                         F.array(*[F.lag(row, i).over(we) for i in range(1, before + 1)]).alias("_prev"),
                         F.array(*[F.lead(row, i).over(we) for i in range(1, after + 1)]).alias("_next"))
    copies = F.concat(F.when(F.col("_ra") == 1, F.col("_prev")).otherwise(F.array().cast(edges.schema["_prev"].dataType)),
                      F.when(F.col("_rd") == 1, F.col("_next")).otherwise(F.array().cast(edges.schema["_next"].dataType)))
    halo = (edges.select(*keys, BLOCK, F.explode(copies).alias("_row")).where(F.col("_row").isNotNull())
            .select(*keys, BLOCK, "_row.*").withColumn("_home", F.lit(False)))
    home = d.drop("_ra", "_rd").withColumn("_home", F.lit(True))
    return home.unionByName(halo.select(*home.columns))


def fill_both(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: str,
              value: str, forward_out: str, backward_out: str) -> DataFrame:
    """Forward and backward fill of ``value`` in one pass; ``block`` names an existing block column.

    Inside each block a window carries the last present value in both
    directions; a per-block table of edge values (one row per block) carries
    them across blocks.
    """
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    wf = Window.partitionBy(*keys, block).orderBy(*[c.asc() for c in cols]).rowsBetween(Window.unboundedPreceding, 0)
    wb = Window.partitionBy(*keys, block).orderBy(*[c.desc() for c in cols]).rowsBetween(Window.unboundedPreceding,
                                                                                           0)
    d = df.withColumn("_lf", F.last(value, ignorenulls=True).over(wf)).withColumn(
        "_lb", F.last(value, ignorenulls=True).over(wb))
    when_present = F.when(F.col(value).isNotNull(), F.struct(*cols))
    edge = d.groupBy(*keys, block).agg(F.max_by(F.col(value), when_present).alias("_ef"),
                                       F.min_by(F.col(value), when_present).alias("_eb"))
    before = Window.partitionBy(*keys).orderBy(F.col(block).asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(block).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.select(*keys, block, F.last("_ef", ignorenulls=True).over(before).alias("_cf"),
                        F.last("_eb", ignorenulls=True).over(after).alias("_cb"))
    return (d.join(carry, [*keys, block], "inner")
            .withColumn(forward_out, F.coalesce(F.col("_lf"), F.col("_cf")))
            .withColumn(backward_out, F.coalesce(F.col("_lb"), F.col("_cb")))
            .drop("_lf", "_lb", "_cf", "_cb"))
