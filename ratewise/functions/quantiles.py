"""Exact order statistics and interpolated quantiles without a global sort.

``percentile`` keeps a map of every distinct value, which is fine for a rating
column (ten values) but not for ids or timestamps at scale.  Here the exact
k-th smallest values are found by histogram refinement: one aggregate counts
values per bucket (at most ``BUCKETS`` rows reach the driver), the bucket that
holds each wanted rank is narrowed in the next pass, and once a bucket holds
few distinct values their exact counts are fetched.  Each pass is a filtered
scan with map-side partial aggregation, so skewed values cost nothing extra.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 65536
DISTINCT_LIMIT = 20000


def _bucket(x: Column, lo: float, width: float, buckets: int = BUCKETS) -> Column:
    b = F.floor((x.cast("double") - F.lit(lo)) / F.lit(width))
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("long")


def _refine(base: DataFrame, pending: list, stats: dict | None = None,
            buckets: int = BUCKETS, distinct_limit: int = DISTINCT_LIMIT,
            first_ids: Column | None = None) -> dict[tuple, float]:
    """Resolve windows of values to exact order statistics.

    ``base`` has a double column ``x``; each pending window is (condition,
    {rank within the window: result key}).  Every level costs one job for
    per-window statistics (skipped when ``stats`` is given) and one for either
    exact value counts (few distinct values) or bucket counts (refinement).
    At most ``buckets`` or ``distinct_limit`` rows per window reach the driver.
    ``first_ids``, if given, computes the window index of the first level
    directly (instead of testing every window's condition in turn).
    """
    found: dict = {}
    level = 0
    while pending:
        if level == 0 and first_ids is not None:
            wid = first_ids
        else:
            wid = F.lit(None).cast("int")
            for i, (cond, _) in reversed(list(enumerate(pending))):
                wid = F.when(cond, F.lit(i)).otherwise(wid)
        tagged = base.withColumn("w", wid).where(F.col("w").isNotNull())
        if stats is None:
            stats = {r["w"]: r for r in tagged.groupBy("w").agg(
                F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                F.approx_count_distinct("x").alias("nd")).collect()}
        exact_ids, split_ids = [], []
        for i in range(len(pending)):
            st = stats.get(i)
            if st is None or not pending[i][1]:
                continue
            if st["nd"] <= distinct_limit or st["lo"] == st["hi"]:
                exact_ids.append(i)
            else:
                split_ids.append(i)
        next_pending: list = []
        if exact_ids:
            rows = (tagged.where(F.col("w").isin(exact_ids)).groupBy("w", "x").count()
                    .collect())  # at most distinct_limit values per window
            by_window: dict[int, list] = {}
            for r in rows:
                by_window.setdefault(r["w"], []).append((r["x"], r["count"]))
            for i in exact_ids:
                wanted = sorted(pending[i][1].items())
                cum, j = 0, 0
                for value, c in sorted(by_window.get(i, [])):
                    while j < len(wanted) and wanted[j][0] <= cum + c:
                        found[wanted[j][1]] = value
                        j += 1
                    cum += c
        if split_ids:
            widths = {}
            bucket_expr = F.lit(None).cast("long")
            for i in reversed(split_ids):
                st = stats[i]
                width = (float(st["hi"]) - float(st["lo"])) / buckets
                if width <= 0 or not math.isfinite(width):
                    width = 1.0
                widths[i] = (float(st["lo"]), width)
                bucket_expr = F.when(F.col("w") == i, _bucket(F.col("x"), *widths[i], buckets)).otherwise(bucket_expr)
            hist = (tagged.where(F.col("w").isin(split_ids)).withColumn("b", bucket_expr)
                    .groupBy("w", "b").count().collect())  # at most ``buckets`` rows per window
            by_window = {}
            for r in hist:
                by_window.setdefault(r["w"], []).append((r["b"], r["count"]))
            for i in split_ids:
                wanted = sorted(pending[i][1].items())
                cum, j = 0, 0
                groups: dict[int, dict] = {}
                for b, c in sorted(by_window.get(i, [])):
                    while j < len(wanted) and wanted[j][0] <= cum + c:
                        groups.setdefault(b, {})[wanted[j][0] - cum] = wanted[j][1]
                        j += 1
                    cum += c
                for b, sub in groups.items():
                    cond = pending[i][0] & (_bucket(F.col("x"), *widths[i], buckets) == F.lit(b))
                    next_pending.append((cond, sub))
        pending = next_pending
        stats = None
        level += 1
    return found


def _stacked(values: DataFrame, columns: list[str]) -> DataFrame:
    """One (c, x) row per non-NULL, non-NaN value of each column, x as DOUBLE."""
    cells = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("x"))
                      for i, c in enumerate(columns)])
    return (values.select(F.inline(cells))
            .where(F.col("x").isNotNull() & ~F.isnan(F.col("x"))))


def order_statistics(values: DataFrame, column: str, ranks) -> tuple[dict[int, float], int]:
    """Exact values at 1-based ``ranks`` among the non-NULL values of ``column``.

    ``ranks`` is a list, or a function of the value count returning one.
    Returns the values by rank and the count.
    """
    found, counts = multi_order_statistics(values, [column], lambda c, n: ranks(n) if callable(ranks)
                                           else ranks)
    return {r: v for (_, r), v in found.items()}, counts[column]


def multi_order_statistics(values: DataFrame, columns: list[str], ranks,
                           buckets: int = BUCKETS, distinct_limit: int = DISTINCT_LIMIT):
    """Order statistics of several columns at once; ``ranks(column, n)`` lists the ranks.

    With many columns, smaller ``buckets`` and ``distinct_limit`` keep what
    each pass brings to the driver small, at the cost of more passes.

    Returns ({(column, rank): value}, {column: non-NULL count}).
    """
    base = _stacked(values, columns)
    first = {r["c"]: r for r in base.groupBy("c").agg(
        F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.approx_count_distinct("x").alias("nd")).collect()}
    counts = {c: (first[i]["n"] if i in first else 0) for i, c in enumerate(columns)}
    pending, stats, index = [], {}, {}
    for i, c in enumerate(columns):
        n = counts[c]
        wanted = {r: (c, r) for r in sorted(set(ranks(c, n))) if 1 <= r <= n}
        if wanted:
            stats[len(pending)] = first[i]
            index[i] = len(pending)
            pending.append((F.col("c") == i, wanted))
    # each first-level window is one whole stacked column: its index is a lookup
    if index and all(i == w for i, w in index.items()):
        first_ids = F.when(F.col("c") < len(pending), F.col("c"))
    else:
        first_ids = None
    return _refine(base, pending, stats, buckets, distinct_limit, first_ids), counts


def type7_positions(n: int, fractions: list[float]) -> dict[float, tuple[int, float]]:
    """For each fraction: the lower 1-based rank and the interpolation weight."""
    out = {}
    for f in fractions:
        h = 1 + f * (n - 1)
        j = int(math.floor(h))
        out[f] = (j, h - j)
    return out


def _interpolate(stats, n: int, fractions, key=lambda r: r) -> dict[float, float]:
    out = {}
    for f, (j, g) in type7_positions(n, fractions).items():
        lo = float(stats[key(j)])
        if g > 0 and j + 1 <= n:
            out[f] = lo + g * (float(stats[key(j + 1)]) - lo)
        else:
            out[f] = lo
    return out


def _type7_ranks(n: int, fractions) -> list[int]:
    out = set()
    for j, g in type7_positions(n, fractions).values():
        out.add(j)
        if g > 0 and j + 1 <= n:
            out.add(j + 1)
    return sorted(out)


def exact_quantiles(values: DataFrame, column: str, fractions: list[float]) -> dict[float, float | None]:
    """Quantiles interpolated between order statistics (position 1 + f(n-1)).

    On 1, 2, 3, 10 the quartiles are 1.75, 2.5 and 4.75.  Returns NULL (None)
    for every fraction when the column has no non-NULL value.
    """
    return multi_quantiles(values, [column], fractions)[column]


def multi_quantiles(values: DataFrame, columns: list[str],
                    fractions: list[float]) -> dict[str, dict[float, float | None]]:
    """``exact_quantiles`` for several columns, sharing every pass over the data."""
    found, counts = multi_order_statistics(values, columns,
                                           lambda c, n: _type7_ranks(n, fractions))
    out = {}
    for c in columns:
        n = counts[c]
        out[c] = ({f: None for f in fractions} if n == 0 else
                  _interpolate(found, n, fractions, key=lambda r, c=c: (c, r)))
    return out
