"""Quality rules learnt as a decision list.

Labelled documents are reduced to a few text statistics.  Sequential covering
then learns one rule at a time: a conjunction of thresholds is grown until it
holds almost only bad documents, pruned back on rows kept for that, added to the
list, and the documents it covers are set aside before the next rule is learnt.
The list is emitted as an ordered SQL CASE expression that anyone can read, edit
and apply.  Statistics, counts and verdicts are all column expressions.

Defined cases: a null or empty text has zeros in every statistic and fails the
base rule; without bad labels the list is empty and keeps what passes the base.
"""

from __future__ import annotations

from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

WINDOW = 5

# Measures that rules may test, as SQL over the statistics.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}

# Candidate thresholds per measure, rules in a list, conditions in a rule, and the
# share and number of bad documents a rule must reach on the rows kept for pruning.
THRESHOLDS = 40
MOST_RULES = 8
MOST_CONDITIONS = 3
LEAST_PRECISION = 0.8
LEAST_COVERED = 3

Condition = tuple[str, int, bool]  # measure, threshold number, above it


def statistics(text: Column) -> dict[str, Column]:
    """word list and counts of a text; ``words`` is an array, the rest are long."""
    text = F.coalesce(text, F.lit(""))
    blanks = " \t\n\x0b\x0c\r"
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, blanks, "")) > 0)
    return {
        "words": F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != ""),
        "word_chars": F.length(F.translate(text, blanks, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def repeated_words(rows: DataFrame, words: str, result: str, n: int = WINDOW) -> DataFrame:
    """Replace an array of words by the number of words in n-word windows found at least twice.

    Each step is a column of its own, so that no array is rebuilt for every element.
    """
    hashed = rows.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word))).drop(words)
    starts = F.sequence(F.lit(0), F.size("_hashes") - n)
    windows = hashed.withColumn("_windows", F.when(F.size("_hashes") >= n, F.transform(
        starts, lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(n)))))).drop("_hashes")
    # most texts repeat no window and skip the sorting
    placed = windows.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))

    def same(a: Column, b: Column) -> Column:  # a place outside the array gives null
        return F.coalesce(F.get("_placed", a)["w"] == F.get("_placed", b)["w"], F.lit(False))

    repeated = F.filter("_placed", lambda x, k: same(k, k + 1) | same(k, k - 1))
    at = placed.withColumn("_at", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    # each repeated window adds the words up to the next one, n at most
    gaps = F.transform("_at", lambda i, k: F.least(
        F.coalesce(F.get("_at", k + 1) - i, F.lit(n)), F.lit(n)))
    total = F.aggregate(gaps, F.lit(0), lambda s, x: s + x)
    return at.withColumn(result, F.coalesce(total, F.lit(0)).cast("long")).drop("_windows", "_placed", "_at")


def measured(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row per document: key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    counted = rows.select(F.col(key), *(c.alias(name) for name, c in statistics(F.col(text)).items()))
    counted = counted.withColumn("n_words", F.size("words").cast("long"))
    return repeated_words(counted, "words", "n_repeat_words").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn(labelled: DataFrame, key: str = "doc_id") -> str:
    """Learn the list from statistics with a 0/1 column ``quality``; returns SQL that is true to keep.

    The driver only sees one count per measure, threshold and label.
    """
    measures = {name: F.expr(sql).cast("double") for name, sql in MEASURES.items()}
    points = [i / THRESHOLDS for i in range(THRESHOLDS + 1)]
    seen = labelled.agg(*(F.percentile_approx(m, points, 1000).alias(name) for name, m in measures.items())).first()
    # thresholds lie halfway between seen values, so that unseen texts near a value fall on its side
    cuts = {name: [(a + b) / 2 for a, b in pairwise(sorted(set(seen[name] or [])))] for name in measures}

    def passed(name: str) -> Column:  # how many thresholds lie below the row's value
        return F.size(F.filter(F.lit(cuts[name]).cast("array<double>"), lambda cut: cut < measures[name]))

    left = stored(labelled.select(
        *(passed(name).alias(name) for name in measures),
        (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64(F.lit("prune"), F.col(key)), F.lit(3)) == 0).alias("pruning")), "labelled")

    def holds(rule: list[Condition]) -> Column:
        out = F.lit(True)
        for name, cut, above in rule:
            out = out & ((F.col(name) > cut) if above else (F.col(name) <= cut))
        return out

    # a value passes threshold number c (from 0) exactly if more than c thresholds lie below it
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        rule: list[Condition] = []
        rest = left
        for done in rules:
            rest = rest.where(~holds(done))
        while len(rule) < MOST_CONDITIONS:
            at = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("cut")) for n in measures)))
            counts = rest.where(~F.col("pruning") & holds(rule)).select(at.alias("at"), "bad").groupBy(
                "at.name", "at.cut").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()
            best = best_condition([tuple(r) for r in counts])
            if best is None:
                break
            rule.append(best)
        if not rule:
            break
        tested = rest.where("pruning").agg(*(
            F.struct(F.coalesce(F.sum(F.when(holds(rule[:k]), F.col("bad"))), F.lit(0)).alias("bad"),
                     F.count(F.when(holds(rule[:k]), 1)).alias("n")).alias(f"first{k}")
            for k in range(1, len(rule) + 1))).first()
        # keep the shortest beginning of the rule that tells bad from good best
        value, size = max((2 * r["bad"] - r["n"], -k) for k, r in enumerate(tested, 1))
        covered = tested[-size - 1]
        if covered["bad"] < LEAST_COVERED or covered["bad"] < LEAST_PRECISION * covered["n"]:
            break
        rules.append(rule[:-size])

    def written(name: str, cut: int, above: bool) -> str:
        return f"{MEASURES[name]} {'>' if above else '<='} {cuts[name][cut]!r}D"

    when = " ".join(f"WHEN {' AND '.join(written(*c) for c in rule)} THEN false" for rule in rules)
    return f"CASE {when} ELSE true END" if rules else "true"


def best_condition(counts: list[tuple[str, int, int, int]]) -> Condition | None:
    """The condition with the most information gain for bad documents, from counts per value.

    ``counts`` holds (measure, thresholds below the value, bad, all); None if no
    condition separates them any better.
    """
    by: dict[str, dict[int, tuple[int, int]]] = {}
    for name, cut, bad, n in counts:
        by.setdefault(name, {})[cut] = (bad, n)
    best, gain = None, 1e-9
    for name, values in sorted(by.items()):
        all_bad, total = (sum(v[i] for v in values.values()) for i in (0, 1))
        if not all_bad or all_bad == total:
            return None
        below_bad = below = 0
        for cut in sorted(values)[:-1]:
            below_bad, below = below_bad + values[cut][0], below + values[cut][1]
            for above, bad, n in ((True, all_bad - below_bad, total - below), (False, below_bad, below)):
                if bad and (won := bad * (log2(bad / n) - log2(all_bad / total))) > gain:
                    best, gain = (name, cut, above), won
    return best


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and verdict: the base rule first, then the learnt list."""
    stats = stored(measured(documents(spark, data_dir)), "statistics")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col("quality").isin(0, 1))
    keep = learn(stats.where(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id"))
    return stats.select("*", base_failed().alias("base_failed"),
                        (~base_failed() & F.expr(keep)).alias("kept"))
