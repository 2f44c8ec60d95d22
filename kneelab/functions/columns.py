"""Column expressions shared by the operators.

Everything here builds a Spark ``Column`` so work stays inside the JVM and
whole-stage code generation. NaN is turned into NULL at the edge, clipping
keeps NULL, and every division that can meet a zero divisor uses
``try_divide`` because ANSI mode raises on a plain division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """Missing readings arrive as NaN or NULL; keep only NULL."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def present(c: ColumnOrName) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def reading(c: ColumnOrName, sentinel: float = 0.0) -> Column:
    """A sensor reading where the sentinel (0.0), NULL and NaN mean "not read"."""
    c = col(c)
    return F.when(present(c) & (c != F.lit(sentinel)), c)


def clip(c: ColumnOrName, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``greatest`` alone would turn it into lo)."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(c.isNotNull(), out)


def div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b as double, NULL on a zero or NULL divisor."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def flag(cond: Column) -> Column:
    """A comparison where NULL counts as false, as a boolean."""
    return F.coalesce(cond, F.lit(False))


def as_int(cond: Column) -> Column:
    return flag(cond).cast("int")


def pct_true(cond: Column) -> Column:
    """Aggregate: 100 x share of rows where the condition holds (NULL counts as false)."""
    return F.avg(as_int(cond).cast("double")) * F.lit(100.0)


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    return F.round(col(c), scale)


def round_half_even(c: ColumnOrName, scale: int) -> Column:
    return F.bround(col(c), scale)


def pair_filter(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Both values of a pair, each NULL unless both are present (pairwise deletion)."""
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def guarded_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: Pearson r over rows where both are present.

    NULL with fewer than two pairs or when either side is constant. ``corr``
    itself raises on a constant column under ANSI mode, so it is built from
    population moments.
    """
    px, py = pair_filter(x, y)
    sx = F.stddev_pop(px)
    sy = F.stddev_pop(py)
    r = F.try_divide(F.covar_pop(px, py), sx * sy)
    ok = (F.count(px) >= 2) & (sx > 0) & (sy > 0)
    return F.when(ok, clip(r, -1.0, 1.0))


def pair_count(x: ColumnOrName, y: ColumnOrName) -> Column:
    px, _ = pair_filter(x, y)
    return F.count(px)


def min_max_scaled(c: ColumnOrName, w: Window, constant: float | None, scale: float = 1.0) -> Column:
    """(v - min) / (max - min) over a window; ``constant`` is used when max == min."""
    c = col(c)
    lo = F.min(c).over(w)
    hi = F.max(c).over(w)
    scaled = F.try_divide(c - lo, hi - lo) * F.lit(scale)
    const = F.lit(None).cast("double") if constant is None else F.lit(float(constant))
    return F.when(c.isNull(), F.lit(None).cast("double")).when(hi == lo, const).otherwise(scaled)


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def intensity_flops(batch: ColumnOrName, d: int = 512) -> Column:
    """Floating-point operations of a (b x d)(d x d) product: 2 b d^2, in BIGINT."""
    return F.lit(2 * d * d).cast("long") * col(batch).cast("long")


def intensity_bytes(batch: ColumnOrName, d: int = 512, width: int = 4) -> Column:
    """Bytes moved by the product: (2 b d + d^2) x width, in BIGINT."""
    b = col(batch).cast("long")
    return (F.lit(2 * d).cast("long") * b + F.lit(d * d).cast("long")) * F.lit(width).cast("long")


def arithmetic_intensity(batch: ColumnOrName, d: int = 512, width: int = 4) -> Column:
    return div(intensity_flops(batch, d), intensity_bytes(batch, d, width))


def argmin_first(value: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: the x of the smallest value, ties to the smallest x; NULL values ignored."""
    v = col(value)
    return F.min_by(col(x), F.when(v.isNotNull(), F.struct(v.alias("v"), col(x).alias("x"))))


def argmax_first(value: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: the x of the largest value, ties to the smallest x; NULL values ignored."""
    v = col(value)
    return F.min_by(col(x), F.when(v.isNotNull(), F.struct((-v).alias("v"), col(x).alias("x"))))


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86_400).cast("int"))
