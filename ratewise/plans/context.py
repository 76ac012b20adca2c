"""The rating pipeline: shared, materialised stages that the named jobs read.

    ratings, movies -> clean_ratings, clean_movies
      -> rating table with its validation hold-out (main / validation)
      -> tuning hold-out of main (train / test)
      -> penalty sweep on train, scored on test -> best penalties
      -> final four-factor model refitted on main

Each stage is written once under the shared work folder (see ``store``) and
read back by every job that needs it (the hold-outs partitioned by ``split``, so
a reader of validation or test scans only that folder), so a report on ``main`` does not redo
cleaning and splitting, and a lost executor only repeats the current stage.
"""

from __future__ import annotations

import threading
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, effects, sampling
from ..sources import tables
from ..store import TableStore, input_fingerprint

TABLE_COLUMNS = cleaning.TABLE_COLUMNS

# Hold-out parameters: seed and held-out fraction of the validation split and
# of the tuning split inside main.
VALIDATION_SEED, VALIDATION_P = 1, Decimal("0.1")
TEST_SEED, TEST_P = 755, Decimal("0.2")
# Penalty grids: 0, 0.25, ..., 10 for one to three factors and 0.5, ..., 10 for
# the four-factor model.
SWEEP_GRID = effects.penalty_grid(0.0, 10.0, 0.25)
FOUR_FACTOR_MIN_LAMBDA = 0.5
# Tables with one row per user, which are joined with ratings.
USER_TABLES = ("effect_user", "backtest_users")

_LOCK = threading.Lock()
_PIPELINES: dict[tuple, "RatingPipeline"] = {}


def pipeline_for(spark: SparkSession, data_dir: str) -> "RatingPipeline":
    """One pipeline object per session, data folder and state of its files.

    Stages are shared while the input files stay the same; replaced files get a
    pipeline, and so models, of their own.
    """
    folder = data_dir.rstrip("/")
    inputs = [input_fingerprint(spark, tables.table_path(folder, n)) for n in ("ratings", "movies")]
    key = (id(spark), spark.sparkContext.applicationId, folder,
           spark.conf.get("ratewise.store.root", None), str(inputs))
    with _LOCK:
        p = _PIPELINES.get(key)
        if p is None:
            p = RatingPipeline(spark, data_dir)
            _PIPELINES[key] = p
        return p


class RatingPipeline:
    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.store = store or TableStore(spark)
        self._lock = threading.RLock()

    # ----------------------------------------------------------------- inputs
    def fingerprint(self, *names: str) -> list:
        return [input_fingerprint(self.spark, tables.table_path(self.data_dir, n)) for n in names]

    def ratings(self) -> DataFrame:
        return tables.read_ratings(self.spark, self.data_dir)

    def movies(self) -> DataFrame:
        return tables.read_movies(self.spark, self.data_dir)

    def rating_lines(self) -> DataFrame:
        return tables.read_rating_lines(self.spark, self.data_dir)

    def movie_lines(self) -> DataFrame:
        return tables.read_movie_lines(self.spark, self.data_dir)

    @cached_property
    def by_user(self) -> tuple[str, int]:
        """Tables of ratings and of users are stored in buckets by this column, all in this number.

        A user's rows then lie together in every stage: they are shuffled once, by cleaning.
        """
        return "userId", cleaning.user_buckets(self.ratings())

    def _persist(self, prefix: str, key) -> effects.Persist:
        def persist(name: str, df: DataFrame) -> DataFrame:
            if name not in USER_TABLES:
                return self.store.materialise(f"{prefix}_{name}", key, lambda: df)
            user, buckets = self.by_user
            return self.store.materialise(f"{prefix}_{name}", key, lambda: df.repartition(buckets, user), buckets=self.by_user)
        return persist

    # -------------------------------------------------------------- cleaning
    def clean_ratings(self) -> DataFrame:
        with self._lock:
            return self.store.materialise(
                "clean_ratings", self.fingerprint("ratings"),
                # A movie's ratings lie together, here and in the tables made from this one: its
                # title, genres and year then take next to no room.
                lambda: cleaning.clean_ratings(self.ratings(), self.by_user[1]).sortWithinPartitions("movieId", "timestamp"),
                buckets=self.by_user)

    def clean_movies(self) -> DataFrame:
        with self._lock:
            return self.store.materialise(
                "clean_movies", self.fingerprint("movies"),
                lambda: cleaning.clean_movies(self.movies()))

    def rating_table(self) -> DataFrame:
        """The rating table by itself; the hold-outs hold its rows, too, and do not need it."""
        with self._lock:
            return self.store.materialise(
                "rating_table", self.fingerprint("ratings", "movies"),
                lambda: cleaning.build_rating_table(self.clean_ratings(), self.clean_movies()), buckets=self.by_user)

    # -------------------------------------------------------------- hold-outs
    def outer_split(self) -> DataFrame:
        """Rating table rows with stratum, drawn, unseen flags and split."""
        with self._lock:
            return self.store.materialise(
                "validation_holdout",
                [self.fingerprint("ratings", "movies"), VALIDATION_SEED, str(VALIDATION_P)],
                lambda: cleaning.build_rating_table(
                    sampling.holdout(self.clean_ratings(), VALIDATION_SEED, VALIDATION_P,
                                     "validation", "main", cold_start="return"),
                    self.clean_movies(), "stratum", "drawn", "unseen_user", "unseen_movie", "split"),
                partition_by=("split",), buckets=self.by_user)

    def main(self) -> DataFrame:
        return self.outer_split().where(F.col("split") == "main").select(*TABLE_COLUMNS)

    def validation(self) -> DataFrame:
        return self.outer_split().where(F.col("split") == "validation").select(*TABLE_COLUMNS)

    def inner_split(self) -> DataFrame:
        """Main rows labelled train, test or discarded (drawn cold-start rows)."""
        with self._lock:
            return self.store.materialise(
                "train_test_holdout",
                [self.fingerprint("ratings", "movies"), TEST_SEED, str(TEST_P)],
                lambda: sampling.holdout(self.main(), TEST_SEED, TEST_P,
                                         "test", "train", cold_start="drop"),
                partition_by=("split",), buckets=self.by_user)

    def train(self) -> DataFrame:
        return self.inner_split().where(F.col("split") == "train").select(*TABLE_COLUMNS)

    def test(self) -> DataFrame:
        return self.inner_split().where(F.col("split") == "test").select(*TABLE_COLUMNS)

    # ----------------------------------------------------------------- models
    @cached_property
    def sweep_model(self) -> effects.EffectModel:
        """Four-factor fit on train for the whole penalty grid."""
        with self._lock:
            key = [self.fingerprint("ratings", "movies"), SWEEP_GRID]
            return effects.fit_effects(self.train(), SWEEP_GRID,
                                       persist=self._persist("sweep", key), user_buckets=self.by_user[1])

    def lambda_sweep(self) -> DataFrame:
        """(n_factors, lambda, rmse): 41 penalties for 1-3 factors, 39 for four."""
        with self._lock:
            key = [self.fingerprint("ratings", "movies"), SWEEP_GRID]
            curves = self.store.materialise(
                "lambda_sweep", key,
                lambda: effects.rmse_by_penalty(self.sweep_model, self.test()))
        keep = (F.col("n_factors") < 4) | (F.col("lambda") >= FOUR_FACTOR_MIN_LAMBDA)
        return curves.where(keep)

    @cached_property
    def best_lambdas(self) -> dict[int, tuple[float, float | None]]:
        """n_factors -> (penalty, rmse); smallest rmse, ties and NULLs as specified."""
        rows = self.lambda_sweep().collect()  # at most a few hundred rows
        best: dict[int, tuple[float, float | None]] = {}
        for f in sorted({r["n_factors"] for r in rows}):
            cands = [(r["rmse"] is None, r["rmse"] if r["rmse"] is not None else 0.0, r["lambda"])
                     for r in rows if r["n_factors"] == f]
            null_flag, score, lam = min(cands)
            best[f] = (lam, None if null_flag else score)
        return best

    @cached_property
    def final_model(self) -> effects.EffectModel:
        """Four-factor model refitted on main at the tuned four-factor penalty."""
        lam = self.best_lambdas[4][0]
        with self._lock:
            key = [self.fingerprint("ratings", "movies"), lam]
            return effects.fit_effects(self.main(), [lam], persist=self._persist("final", key))
