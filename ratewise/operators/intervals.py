"""Intervals for differences between model errors, by resampling in one pass.

Rows are dealt into ``GROUPS`` groups by a hash, and only the groups' sums of squared
errors are kept.  Resampling groups of randomly dealt rows spreads the total as much as
resampling the rows themselves, so thousands of resamples need no further pass over the
data.  All models are resampled together: what they have in common cancels out.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The spread is known to about 1% with this many groups, the quantiles with this many resamples.
GROUPS = 4096
RESAMPLES = 4000


def gain_intervals(rows: DataFrame, errors: Sequence[Column], keys: Sequence[str], level: float = 0.95,
                   seed: int = 1) -> DataFrame:
    """step_a, step_b, gain, lo, hi for every two of ``errors`` (label minus prediction, per row).

    ``gain`` is the root mean squared error of step_a minus that of step_b; steps count from 1.
    """
    group = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(GROUPS))
    sums = rows.groupBy(group.alias("group")).agg(
        F.count("*").alias("n"), *(F.sum(e * e).alias(f"s{k}") for k, e in enumerate(errors)))
    found = np.array([r[1:] for r in sums.orderBy("group").collect()], float).reshape(-1, len(errors) + 1)
    out, pairs = [], list(combinations(range(len(errors)), 2))
    if len(found):
        weights = np.random.default_rng(seed).poisson(1.0, (RESAMPLES, len(found))).astype(float)
        drawn = weights @ found
        drawn = drawn[drawn[:, 0] > 0]  # a table of a few rows may draw none of them
        rmse, all_rmse = (np.sqrt(x[:, 1:] / x[:, :1]) for x in (drawn, found.sum(axis=0, keepdims=True)))
        edges = [(1 - level) / 2, (1 + level) / 2]
        for a, b in pairs:
            lo, hi = np.quantile(rmse[:, a] - rmse[:, b], edges)
            out.append((a + 1, b + 1, float(all_rmse[0, a] - all_rmse[0, b]), float(lo), float(hi)))
    else:
        out = [(a + 1, b + 1, None, None, None) for a, b in pairs]
    return rows.sparkSession.createDataFrame(out, "step_a int, step_b int, gain double, lo double, hi double")
