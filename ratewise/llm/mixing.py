"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each holding one block of equally many words.  Slot
``i`` gets the golden-ratio point ``frac(i / phi)``; the cumulative target
weights map that point to a source, so every stretch of the schedule, short or
long, holds the sources close to their weights.  Each source's documents are
shuffled and laid end to end, again from the front when they run out; its k-th
slot takes the k-th block of that line.

Defined cases: null texts and texts without words have size 0 and are never
taken; a null source is a source of its own, ordered last; rows that repeat an
identifier are mixed as separate rows; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, add_starts, documents, group_key, leading_bits, stored

GOLDEN = 0.6180339887498949  # 1 / phi

# Words in a block; smaller corpora use smaller blocks to have this many slots.
BLOCK_WORDS = 4096
LEAST_SLOTS = 1 << 14

# No document is repeated more often than this.
MOST_LAPS = 3

RATIO = (5.0, 2.0, 1.0)


def targets(sizes: dict[str, int], weights: dict[str, float], laps: int = MOST_LAPS) -> dict[str, float]:
    """Words to take from each source: all sizes shared by weight, at most ``laps`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    open_, left = {s for s in sizes if weights[s] > 0}, float(sum(sizes.values()))
    out = dict.fromkeys(sizes, 0.0)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > laps * sizes[s]}
        for s in full or open_:
            out[s] = float(laps * sizes[s]) if full else unit * weights[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def sized(rows: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """One narrow row per document, in shuffled order within its source."""
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD))
    return stored(rows.select(F.col(key).alias("id"), group_key(F.col(source)).alias("source"),
                              words.cast("long").alias("size"),
                              F.xxhash64(F.lit("mix"), F.col(key)).alias("spot"),
                              F.monotonically_increasing_id().alias("row")), "sizes")


def schedule(slots: int, goals: dict[str, float], spark: SparkSession) -> DataFrame:
    """slot, source, k: the source of every slot and its rank among that source's slots."""
    names, ends, total = sorted(goals), [], 0.0
    for name in names:
        total += goals[name]
        ends.append(total)
    point = (F.col("slot") * F.lit(GOLDEN)) % F.lit(1.0) * F.lit(total)
    passed = F.size(F.filter(F.lit(ends[:-1]).cast("array<double>"), lambda end: end <= point))
    chosen = spark.range(slots).withColumnRenamed("id", "slot").withColumn(
        "source", F.element_at(F.lit(names).cast("array<string>"), passed + 1))
    return add_starts(chosen, "source", F.expr("slot div 65536"), ["slot"], F.lit(1), "k")


def mix(sizes: DataFrame, goals: dict[str, float]) -> DataFrame:
    """The mix itself: slot, id, row, start and length of each stretch of words taken."""
    spark, total = sizes.sparkSession, round(sum(goals.values()))
    block = max(1, min(BLOCK_WORDS, total // LEAST_SLOTS))
    lengths = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    facts = spark.createDataFrame(
        [(s, n, min(MOST_LAPS, int(goals[s] / n) + 2)) for s, n in lengths.items() if n],
        "source string, line long, laps int")
    laid = add_starts(sizes.where("size > 0"), "source", leading_bits("spot"),
                      ["spot", "id", "row"], "size", "at").join(facts, "source")
    lap = laid.withColumn("lap", F.explode(F.sequence(F.lit(0), F.col("laps") - 1)))
    lap = lap.withColumn("at", F.col("at") + F.col("lap") * F.col("line"))
    cut = lap.withColumn("k", F.explode(F.sequence(
        F.expr(f"at div {block}"), F.expr(f"(at + size - 1) div {block}"))))
    first: Column = F.greatest("at", F.col("k") * block)
    last: Column = F.least(F.col("at") + F.col("size"), (F.col("k") + 1) * block)
    slots = schedule(-(-total // block), goals, spark)
    return cut.withColumns({"start": first - F.col("at"), "length": last - first}).join(
        slots, ["source", "k"]).select("slot", "id", "row", "start", "length")


def mixed(rows: DataFrame, ratio: tuple[float, ...] = RATIO, key: str = "doc_id",
          text: str = "text", source: str = "source") -> DataFrame:
    """Every document with its size, its source's size and target, and the words taken.

    Sources weigh ``ratio``, repeating, in code-point order.  The table of sources
    (one row each) is kept by the driver.
    """
    spark = rows.sparkSession
    sizes = sized(rows, key, text, source)
    lengths = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    goals = targets(lengths, {s: ratio[i % len(ratio)] for i, s in enumerate(sorted(lengths))})
    facts = spark.createDataFrame([(s, n, goals[s]) for s, n in lengths.items()],
                                  "source string, source_size long, target double")
    per_row = sizes.join(facts, "source")
    if not sum(goals.values()):
        return per_row.withColumn("taken", F.lit(0).cast("long"))
    taken = mix(sizes, goals).groupBy("row").agg(F.sum("length").alias("taken"))
    return per_row.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mix_documents(rows: DataFrame, ratio: tuple[float, ...] = RATIO, key: str = "doc_id",
                  text: str = "text", source: str = "source") -> DataFrame:
    """The documents as often as the mix takes them, all columns unchanged.

    A document that the mix takes in part (where a source's share ends) comes whole.
    Rows that repeat an identifier come as often as the mix takes them on average.
    """
    copies = (mixed(rows, ratio, key, text, source).where("taken > 0").groupBy(F.col("id").alias("_id"))
              .agg(F.ceil(F.sum("taken") / F.sum("size")).cast("int").alias("_copies")))
    packed = rows.select(F.struct("*").alias("_row"), F.col(key).alias("_id"))
    return (packed.alias("a").join(copies.alias("b"), F.col("a._id").eqNullSafe(F.col("b._id")))
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .select("_row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixed(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
