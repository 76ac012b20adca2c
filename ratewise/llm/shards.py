"""Shard placement by a weighted hash tree.

A cluster is a tree: regions hold racks, racks hold shards, and every shard has
a weight.  A row descends the tree; at each level every child draws
``-ln(u) / weight`` with ``u`` hashed from the row's key and the child's name,
and the smallest draw wins.  A child is thus chosen in proportion to its weight,
and a change of weight moves rows only into or out of the subtrees whose weights
changed.  All of it is column expressions: nothing is shuffled to place a row.

Null keys draw like any other value and meet on one shard; repeated keys stay
together; an empty table gives an empty result.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import add_starts, documents, leading_bits, stored

ROOT = "cluster"
LEVELS = 3

Tree = dict[str, dict[str, dict[int, float]]]


def plain_tree(shards: int) -> Tree:
    """Equal shards 0 to ``shards - 1`` in racks of four, two racks to a region."""
    tree: Tree = {}
    for shard in range(shards):
        region = tree.setdefault(f"region-{shard // 8}", {})
        region.setdefault(f"rack-{shard // 4}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    Only the new region's weight differs from before, so rows move into the new
    shard and nowhere else.
    """
    shard = 1 + max((s for racks in tree.values() for r in racks.values() for s in r), default=-1)
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def place(key: Column, tree: Tree) -> Column:
    """The shard (int) that ``key`` descends to; null if no shard has a weight."""
    # regions and racks are known by their path, as racks of two regions may share a name
    children: dict[str, list[dict]] = {ROOT: []}

    def add(parent: str, name: str, path: str, weight: float) -> None:
        if weight > 0:
            children[parent].append({"name": name, "path": path, "weight": float(weight)})

    def held(path: str) -> float:
        return sum(c["weight"] for c in children[path])

    for region, racks in tree.items():
        region_path = f"{ROOT}/{region}"
        children[region_path] = []
        for rack, shards in racks.items():
            path = f"{region_path}/{rack}"
            children[path] = []
            for shard, weight in shards.items():
                add(path, str(shard), str(shard), weight)
            add(region_path, rack, path, held(path))
        add(ROOT, region, region_path, held(region_path))
    nodes = F.from_json(F.lit(json.dumps(children)),
                        "map<string,array<struct<name:string,path:string,weight:double>>>")

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        u = (bits + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["path"].alias("path"))

    at: Column = F.lit(ROOT)
    for _ in range(LEVELS):
        at = F.array_min(F.transform(F.element_at(nodes, at), draw))["path"]
    return at.cast("int")


def shard_documents(rows: DataFrame, tree: Tree, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Place every row and number the rows of each shard from 0 without gaps.

    Returns the key, the text's ``size`` (UTF-8 bytes plus 1; null text: 1) and
    ``text_crc32``, the ``shard``, the ``slot`` in it, and ``grown_shard``, the
    shard after one more has been added.
    """
    placed = stored(rows.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        place(F.col(key), tree).alias("shard"),
        place(F.col(key), grown(tree)).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), F.col(key)).alias("_spot"),
    ), "placed")
    return add_starts(placed, "shard", leading_bits("_spot"), ["_spot", key], F.lit(1),
                      "slot").drop("_spot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 equal shards: placement, slot, and placement over 17."""
    placed = shard_documents(documents(spark, data_dir), plain_tree(16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         "slot", "grown_shard")
