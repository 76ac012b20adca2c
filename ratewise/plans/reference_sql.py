"""Reference SQL (DuckDB dialect) for the shared stages of the pipeline.

These are plain-SQL statements of what the Spark jobs compute, written for a
single-node engine over the raw tables ``ratings`` and ``movies``.  The tests
run them and compare results with the Spark jobs.  Each job's own reference
query lives beside the job and starts with ``WITH`` plus the CTEs below.
"""

def clean_ratings_cte(source: str = "ratings", name: str = "clean_ratings") -> str:
    """Valid ratings reduced to the latest per (userId, movieId), larger rating on ties."""
    return f"""
{name} AS (
  SELECT userId, movieId, rating, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                 ORDER BY "timestamp" DESC, rating DESC) AS rn
    FROM {source}
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      AND "timestamp" IS NOT NULL)
  WHERE rn = 1)"""


CLEAN_RATINGS_CTE = clean_ratings_cte()

def clean_movies_cte(source: str = "movies") -> str:
    """One catalogue row per movie: smallest raw title, then genres (NULL last);
    title split at the last parenthesised group."""
    return CLEAN_MOVIES_TEMPLATE.replace("{source}", source)


CLEAN_MOVIES_TEMPLATE = r"""
picked_movies AS (
  SELECT movieId, title AS raw_title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY title, genres NULLS LAST) AS rn
    FROM {source})
  WHERE rn = 1),
clean_movies AS (
  SELECT movieId, raw_title,
         CASE WHEN regexp_full_match(raw_title, '(?s)(.*) \(([0-9 \-]*)\)')
              THEN regexp_extract(raw_title, '(?s)^(.*) \(([0-9 \-]*)\)$', 1) END AS title,
         genres,
         CASE WHEN regexp_full_match(raw_title, '(?s)(.*) \(([0-9]+)\)')
              THEN TRY_CAST(regexp_extract(raw_title, '(?s)^(.*) \(([0-9]+)\)$', 2) AS INTEGER)
         END AS year_released
  FROM picked_movies)"""

CLEAN_MOVIES_CTE = clean_movies_cte()

RATING_TABLE_CTE = """
rating_table AS (
  SELECT r.userId, r.movieId, r.rating, r."timestamp", m.title, m.genres, m.year_released
  FROM clean_ratings r LEFT JOIN clean_movies m ON r.movieId = m.movieId)"""


def _draw_ctes(prefix: str, source: str, seed: int, p: str) -> str:
    """Stratified draw of ``source``: quartile strata, md5 order, first ceil(n*p)."""
    return f"""
{prefix}_q AS (
  SELECT min(rating) AS q0, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM {source}),
{prefix}_strat AS (
  SELECT s.*,
         CAST((CASE WHEN q1 > q0 AND rating > q1 THEN 1 ELSE 0 END)
            + (CASE WHEN q2 > q1 AND rating > q2 THEN 1 ELSE 0 END)
            + (CASE WHEN q3 > q2 AND rating > q3 THEN 1 ELSE 0 END) AS INTEGER) AS stratum,
         md5('{seed}:' || CAST(userId AS VARCHAR) || ':' || CAST(movieId AS VARCHAR)) AS digest
  FROM {source} s, {prefix}_q),
{prefix}_drawn AS (
  SELECT * EXCLUDE (rn, n_stratum, digest), rn <= ceil(n_stratum * {p}) AS drawn FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY digest) AS rn,
           count(*) OVER (PARTITION BY stratum) AS n_stratum
    FROM {prefix}_strat)),
{prefix}_known_movies AS (SELECT DISTINCT movieId FROM {prefix}_drawn WHERE NOT drawn),
{prefix}_known_users AS (SELECT DISTINCT userId FROM {prefix}_drawn WHERE NOT drawn),
{prefix}_checked AS (
  SELECT d.*,
         CASE WHEN d.drawn THEN d.movieId NOT IN (SELECT movieId FROM {prefix}_known_movies) END
           AS unseen_movie,
         CASE WHEN d.drawn THEN d.userId NOT IN (SELECT userId FROM {prefix}_known_users) END
           AS unseen_user
  FROM {prefix}_drawn d)"""


TABLE_COLS = 'userId, movieId, rating, "timestamp", title, genres, year_released'

OUTER_SPLIT_CTES = _draw_ctes("outer", "rating_table", 1, "0.1") + f""",
outer_split AS (
  SELECT *, CASE WHEN drawn AND NOT unseen_movie AND NOT unseen_user
                 THEN 'validation' ELSE 'main' END AS split
  FROM outer_checked),
main AS (SELECT {TABLE_COLS} FROM outer_split WHERE split = 'main'),
validation AS (SELECT {TABLE_COLS} FROM outer_split WHERE split = 'validation')"""

INNER_SPLIT_CTES = _draw_ctes("inner", "main", 755, "0.2") + f""",
inner_split AS (
  SELECT *, CASE WHEN NOT drawn THEN 'train'
                 WHEN unseen_movie OR unseen_user THEN 'discarded'
                 ELSE 'test' END AS split
  FROM inner_checked),
train AS (SELECT {TABLE_COLS} FROM inner_split WHERE split = 'train'),
test AS (SELECT {TABLE_COLS} FROM inner_split WHERE split = 'test')"""

# Everything up to train and test.
PIPELINE_CTES = ",".join([CLEAN_RATINGS_CTE, CLEAN_MOVIES_CTE, RATING_TABLE_CTE,
                          OUTER_SPLIT_CTES, INNER_SPLIT_CTES])


def effects_ctes(prefix: str, fit: str, lambdas: str) -> str:
    """Sequential regularised effects on table ``fit`` for each penalty in ``lambdas``.

    ``lambdas`` is a CTE with one column ``lam``.  NULL keys form a group and
    match with IS NOT DISTINCT FROM.
    """
    return f"""
{prefix}_mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {fit}),
{prefix}_bi AS (
  SELECT l.lam, f.movieId, count(*) AS n, sum(f.rating - m.mu) / (count(*) + l.lam) AS b_i
  FROM {fit} f, {prefix}_mu m, {lambdas} l GROUP BY l.lam, f.movieId),
{prefix}_bu AS (
  SELECT bi.lam, f.userId, count(*) AS n,
         sum(f.rating - m.mu - bi.b_i) / (count(*) + bi.lam) AS b_u
  FROM {fit} f, {prefix}_mu m JOIN {prefix}_bi bi ON bi.movieId = f.movieId
  GROUP BY bi.lam, f.userId),
{prefix}_bg AS (
  SELECT bi.lam, f.genres, count(*) AS n,
         sum(f.rating - m.mu - bi.b_i - bu.b_u) / (count(*) + bi.lam) AS b_g
  FROM {fit} f, {prefix}_mu m
  JOIN {prefix}_bi bi ON bi.movieId = f.movieId
  JOIN {prefix}_bu bu ON bu.userId = f.userId AND bu.lam = bi.lam
  GROUP BY bi.lam, f.genres),
{prefix}_by AS (
  SELECT bi.lam, f.year_released, count(*) AS n,
         sum(f.rating - m.mu - bi.b_i - bu.b_u - bg.b_g) / (count(*) + bi.lam) AS b_y
  FROM {fit} f, {prefix}_mu m
  JOIN {prefix}_bi bi ON bi.movieId = f.movieId
  JOIN {prefix}_bu bu ON bu.userId = f.userId AND bu.lam = bi.lam
  JOIN {prefix}_bg bg ON bg.genres IS NOT DISTINCT FROM f.genres AND bg.lam = bi.lam
  GROUP BY bi.lam, f.year_released)"""


def scored_cte(prefix: str, rows: str, lambdas: str, name: str) -> str:
    """``rows`` x penalties with the four cumulative predictions p1..p4."""
    return f"""
{name} AS (
  SELECT l.lam, r.userId, r.movieId, r.rating,
         m.mu + bi.b_i AS p1,
         m.mu + bi.b_i + bu.b_u AS p2,
         m.mu + bi.b_i + bu.b_u + bg.b_g AS p3,
         m.mu + bi.b_i + bu.b_u + bg.b_g + yr.b_y AS p4
  FROM {rows} r CROSS JOIN {lambdas} l CROSS JOIN {prefix}_mu m
  LEFT JOIN {prefix}_bi bi ON bi.lam = l.lam AND bi.movieId = r.movieId
  LEFT JOIN {prefix}_bu bu ON bu.lam = l.lam AND bu.userId = r.userId
  LEFT JOIN {prefix}_bg bg ON bg.lam = l.lam AND bg.genres IS NOT DISTINCT FROM r.genres
  LEFT JOIN {prefix}_by yr ON yr.lam = l.lam
                          AND yr.year_released IS NOT DISTINCT FROM r.year_released)"""


def _rmse(pred: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {pred} IS NULL) = 0 AND count(*) > 0 "
            f"THEN sqrt(avg((rating - {pred}) * (rating - {pred}))) END")


SWEEP_CTES = """
grid AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(0, 41) t(i))""" + "," + \
    effects_ctes("sw", "train", "grid") + "," + scored_cte("sw", "test", "grid", "sw_scored") + f""",
sweep AS (
  SELECT 1 AS n_factors, lam, {_rmse('p1')} AS rmse FROM sw_scored GROUP BY lam
  UNION ALL SELECT 2, lam, {_rmse('p2')} FROM sw_scored GROUP BY lam
  UNION ALL SELECT 3, lam, {_rmse('p3')} FROM sw_scored GROUP BY lam
  UNION ALL SELECT 4, lam, {_rmse('p4')} FROM sw_scored WHERE lam >= 0.5 GROUP BY lam),
best AS (
  SELECT n_factors, lam, rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY n_factors
                                 ORDER BY rmse ASC NULLS LAST, lam ASC) AS rn
    FROM sweep)
  WHERE rn = 1),
final_lambda AS (SELECT lam FROM best WHERE n_factors = 4)"""

# The four-factor model refitted on main at the tuned penalty, and validation scored.
FINAL_CTES = SWEEP_CTES + "," + effects_ctes("fin", "main", "final_lambda") + "," + \
    scored_cte("fin", "validation", "final_lambda", "fin_scored")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def rmse_sql(pred: str) -> str:
    return _rmse(pred)
