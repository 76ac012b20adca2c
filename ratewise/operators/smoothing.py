"""Trend curves: local quadratic regression (loess) and a penalised regression spline.

Loess (Cleveland 1979), span 0.75, degree 2, tricube weights, evaluated on an
evenly spaced grid.  Each point row is expanded once per grid point (a
generator over a literal grid, not a join), the bandwidth at a grid point is
the distance to its q-th nearest point, and the local fit is solved in closed
form from weighted moments of the centred x.  The q-th nearest distance is an
exact order statistic found by histogram refinement, so no group gathers the
point set; the cost is a few scans of points x grid, which is why the automatic
choice still prefers the one-scan spline for large point sets.

The penalised spline (in the spirit of Wood 2011) fits a cubic truncated-power
basis with knots at approximate quantiles of x.  Spark aggregates the
sufficient statistics X'X, X'y and y'y in one pass; only that small matrix
reaches the driver, where the penalty is chosen by generalised cross
validation and the 95% band comes from the Bayesian posterior covariance.  Its
cost is one scan whatever the number of points.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import multi_order_statistics

GRID_POINTS = 80
SPAN = 0.75
LOESS_MAX_POINTS = 1000
# Buckets per grid point in each pass of the bandwidth search (80 grid points
# bring at most 80 x 1024 counts to the driver per pass).
BANDWIDTH_BUCKETS = 1024
SPLINE_KNOTS = 8
Z95 = 1.959963984540054


def _grid(lo: float, hi: float, size: int) -> list[float]:
    if size == 1:
        return [lo]
    return [lo + (hi - lo) * i / (size - 1) for i in range(size)]


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _points(points: DataFrame, x: str, y: str, persist) -> DataFrame:
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
                .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pts if persist is None else persist(pts)


def loess(points: DataFrame, x: str, y: str, grid_size: int = GRID_POINTS,
          span: float = SPAN, persist=None) -> DataFrame:
    """(pos, x, fit) on an even grid from min x to max x; fit NULL under 3 weighted points.

    The points are read by several passes; ``persist`` (e.g. a checkpoint)
    materialises them once when they are costly to recompute.
    """
    return _local_fits(_points(points, x, y, persist), grid_size, span).select("pos", "x", "fit")


def loess_band(points: DataFrame, x: str, y: str, grid_size: int = GRID_POINTS,
               span: float = SPAN, persist=None) -> DataFrame:
    """(pos, x, fit, se, lo, hi): the loess curve with a pointwise 95% band.

    A fit is a weighted sum of the y values, so its standard error is the residual
    standard deviation times the root of the summed squares of those weights.  The
    residual variance is the squared error over n - 2 tr(L) + tr(LL'), with L the
    matrix of the weights at the points themselves.  Fits, own weights and squared
    weights at the points are interpolated between grid points, so that the band costs
    one more scan, not a fit for every point.  Points next to a grid point without a fit
    are left out of the variance; se is NULL if no degree of freedom is left.
    """
    pts = _points(points, x, y, persist)
    curve = sorted(_local_fits(pts, grid_size, span).collect())  # one row per grid point
    schema = "pos INT, x DOUBLE, fit DOUBLE, se DOUBLE, lo DOUBLE, hi DOUBLE"
    if not curve:
        return points.sparkSession.createDataFrame([], schema)
    first, width = curve[0]["x"], (curve[-1]["x"] - curve[0]["x"]) or 1.0
    place = (F.col("x") - first) / width * (len(curve) - 1)
    left = F.least(F.floor(place), F.lit(max(len(curve) - 2, 0))).cast("int")
    right = F.least(left + 1, F.lit(len(curve) - 1))

    def between(name: str):
        values = F.array(*[F.lit(r[name]).cast("double") for r in curve])
        return F.get(values, left) * (1 - place + left) + F.get(values, right) * (place - left)

    at = pts.select("y", *[between(c).alias(c) for c in ("fit", "own", "squares")]).where("fit IS NOT NULL")
    error, free = at.agg(F.sum(F.pow(F.col("y") - F.col("fit"), 2)),
                         F.sum(1 - 2 * F.col("own") + F.col("squares"))).first()
    deviation = math.sqrt(error / free) if free and free > 1e-9 else None
    rows = []
    for r in curve:
        se = None if deviation is None or r["fit"] is None else deviation * math.sqrt(r["squares"])
        band = (None, None) if se is None else (r["fit"] - Z95 * se, r["fit"] + Z95 * se)
        rows.append((r["pos"], r["x"], r["fit"], se, *band))
    return points.sparkSession.createDataFrame(rows, schema)


def _local_fits(pts: DataFrame, grid_size: int, span: float) -> DataFrame:
    """(pos, x, fit, own, squares) of points (x, y) at each grid point.

    The fit is a weighted sum of the y values: ``own`` is the weight that a point at
    the grid point itself has, ``squares`` the sum of all squared weights.
    """
    stats = pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n")).first()
    if not stats["n"]:
        return pts.sparkSession.createDataFrame(
            [], "pos INT, x DOUBLE, fit DOUBLE, own DOUBLE, squares DOUBLE")
    n = stats["n"]
    q = int(math.floor(span * n))
    grid = _grid(stats["lo"], stats["hi"], grid_size)
    # bandwidth at each grid point: the distance to its q-th nearest point,
    # found exactly by histogram refinement over one distance column per grid
    # point, so no task or group ever holds a whole point set
    h = [None] * len(grid)
    if q >= 1:
        names = [f"d{i}" for i in range(len(grid))]
        dists = pts.select(*[F.abs(F.col("x") - F.lit(g)).alias(c) for c, g in zip(names, grid)])
        found, _ = multi_order_statistics(dists, names, lambda c, m: [q],
                                          buckets=BANDWIDTH_BUCKETS,
                                          distinct_limit=BANDWIDTH_BUCKETS)
        h = [found.get((c, q)) for c in names]
    cells = F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(g).alias("x0"),
                               F.lit(bw).cast("double").alias("h"))
                      for i, (g, bw) in enumerate(zip(grid, h))])
    weighted = pts.select("x", "y", F.inline(cells)).withColumn("d", F.abs(F.col("x") - F.col("x0")))
    u = F.col("x") - F.col("x0")
    ratio = F.col("d") / F.col("h")
    w = F.when(F.col("d") < F.col("h"), F.pow(1 - F.pow(ratio, 3), 3)).otherwise(F.lit(0.0))
    weighted = weighted.withColumn("w", w).withColumn("u", u)
    m = weighted.groupBy("pos", "x0").agg(
        F.count_if(F.col("w") > 0).alias("npos"),
        *[F.sum(F.col("w") * F.pow(F.col("u"), k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.col("y") * F.pow(F.col("u"), k)).alias(f"t{k}") for k in range(3)],
        *[F.sum(F.col("w") * F.col("w") * F.pow(F.col("u"), k)).alias(f"v{k}") for k in range(5)])
    s = [F.col(f"s{k}") for k in range(5)]
    t = [F.col(f"t{k}") for k in range(3)]
    det = _det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    num = _det3(t[0], s[1], s[2], t[1], s[2], s[3], t[2], s[3], s[4])
    solved = (F.col("npos") >= 3) & (det != 0)
    # a point at distance u has the weight w (c0 + c1 u + c2 u^2) in the fit
    c = [(s[2] * s[4] - s[3] * s[3]) / det, (s[2] * s[3] - s[1] * s[4]) / det, (s[1] * s[3] - s[2] * s[2]) / det]
    squares = sum(c[j] * c[k] * F.col(f"v{j + k}") for j in range(3) for k in range(3))
    return m.select(F.col("pos").cast("int"), F.col("x0").alias("x"), F.when(solved, num / det).alias("fit"),
                    F.when(solved, c[0]).alias("own"), F.when(solved, squares).alias("squares"))


def _basis(xs: np.ndarray, knots: list[float], lo: float, scale: float) -> np.ndarray:
    z = (xs - lo) / scale
    cols = [np.ones_like(z), z, z ** 2, z ** 3]
    for k in knots:
        kz = (k - lo) / scale
        cols.append(np.clip(z - kz, 0, None) ** 3)
    return np.stack(cols, axis=-1)


def spline_smooth(points: DataFrame, x: str, y: str, grid_size: int = GRID_POINTS,
                  n_knots: int = SPLINE_KNOTS) -> DataFrame:
    """(pos, x, fit, se, lo, hi) from a penalised cubic regression spline."""
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
                .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fr = [(i + 1) / (n_knots + 1) for i in range(n_knots)]
    st = pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n"),
                 F.percentile_approx("x", fr, 10000).alias("q")).first()
    spark = points.sparkSession
    schema = "pos INT, x DOUBLE, fit DOUBLE, se DOUBLE, lo DOUBLE, hi DOUBLE"
    if not st["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n = st["lo"], st["hi"], st["n"]
    scale = (hi - lo) or 1.0
    knots = sorted({k for k in st["q"] if lo < k < hi})
    p = 4 + len(knots)
    z = (F.col("x") - F.lit(lo)) / F.lit(scale)
    basis = [F.lit(1.0), z, z * z, z * z * z] + \
        [F.pow(F.greatest(z - F.lit((k - lo) / scale), F.lit(0.0)), 3) for k in knots]
    aggs = [F.sum(basis[i] * basis[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(basis[i] * F.col("y")).alias(f"xy_{i}") for i in range(p)]
    aggs += [F.sum(F.col("y") * F.col("y")).alias("yy")]
    r = pts.agg(*aggs).first()  # p*(p+1)/2 + p + 1 numbers
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
    xty = np.array([r[f"xy_{i}"] for i in range(p)])
    yty = r["yy"]
    penalty = np.zeros((p, p))
    penalty[4:, 4:] = np.eye(p - 4)
    best = None
    for log_lam in np.linspace(-8, 4, 49):
        lam = 10.0 ** log_lam
        a = xtx + lam * penalty + 1e-12 * np.eye(p)
        beta = np.linalg.solve(a, xty)
        rss = yty - 2 * beta @ xty + beta @ xtx @ beta
        edf = float(np.trace(np.linalg.solve(a, xtx)))
        if n - edf <= 0:
            continue
        gcv = n * max(rss, 0.0) / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, beta, a, rss, edf)
    if best is None:
        return spark.createDataFrame([], schema)
    _, beta, a, rss, edf = best
    sigma2 = max(rss, 0.0) / max(n - edf, 1.0)
    cov = np.linalg.inv(a) * sigma2
    grid = np.array(_grid(lo, hi, grid_size))
    b = _basis(grid, knots, lo, scale)
    fit = b @ beta
    se = np.sqrt(np.einsum("ij,jk,ik->i", b, cov, b))
    rows = [(i + 1, float(g), float(f), float(s), float(f - Z95 * s), float(f + Z95 * s))
            for i, (g, f, s) in enumerate(zip(grid, fit, se))]
    return spark.createDataFrame(rows, schema)
