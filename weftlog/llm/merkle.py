"""Merkle manifest of a dataset, with inclusion proofs for any of its rows.

Every row is a leaf, hashed over chosen columns.  The leaves of a part (say, a language) form
a tree in which each run of eight neighbours becomes one node; the parts' roots form a last
tree on top.  Whoever holds the root can check single rows without the rest of the data.

Proofs are made for many rows at once.  A block of neighbouring leaves works out which nodes
of its rows' paths cannot be derived from those rows, fetches each of them once, computes the
shared inner nodes itself and then writes out the proof of each row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftlog.llm.common import materialise

FAN_OUT = 8
# Leaves whose proofs one group of a task makes together: a power of the fan-out.
BLOCK = FAN_OUT**4
RESERVED = {"part", "key", "leaf", "position", "subroot", "n_leaves", "part_position", "n_parts", "block", "left", "right",
            "_part", "_range", "_r", "_before", "_at"}

Nodes = dict[tuple[int, int], str]


def digest(value: Column) -> Column:
    return F.sha2(value, 256)


def leaf_digest(*columns: str) -> Column:
    """Lower-case hex SHA-256 over the columns' values, each ``<bytes>:<text>``, or ``-`` for null."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-"))
    return digest(F.concat(*(part(F.col(c).cast("string")) for c in columns)))


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``part``, ``key``, ``position`` and ``leaf`` digest of every row, and the carried columns.

    ``nodes``: part, ``level`` (0 is a leaf), ``position`` and ``digest`` of all nodes; the top
    tree has ``top`` set and a null part.  ``parts``: the number of leaves and the root of every
    part, its position in the top tree, and the number of parts.
    """

    leaves: DataFrame
    nodes: DataFrame
    parts: DataFrame
    root: str | None


def _same(part: str, other: str) -> Column:
    return F.col(part).eqNullSafe(F.col(other))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in ``order`` within each ``part``.

    Rows are dealt by range and numbered within each range, so a large part is spread over
    tasks; a small table has how many rows of the part lie in the ranges before.
    """
    dealt = materialise(rows.repartitionByRange("part", *order).withColumn("_range", F.spark_partition_id()), "merkle-ranges")
    before = Window.partitionBy("_part").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(F.col("part").alias("_part"), F.col("_range").alias("_r")).count().withColumn(
        "_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    at = F.row_number().over(Window.partitionBy("part", "_range").orderBy(*order)) - 1
    placed = dealt.withColumn("_at", at).join(ranges, _same("part", "_part") & (F.col("_range") == F.col("_r")))
    return placed.withColumn("position", F.col("_before") + F.col("_at")).drop("_part", "_r", "_range", "_before", "_at")


def _grow(nodes: DataFrame) -> DataFrame:
    """All levels above ``nodes`` (part, position, digest, width), theirs included, with ``level``.

    ``width`` is the number of nodes of the part on that level; a part is done at width one.
    """
    levels = [materialise(nodes.withColumn("level", F.lit(0)), "merkle-nodes")]
    while True:
        below = levels[-1].where("width > 1")
        run = F.array_sort(F.collect_list(F.struct("position", "digest")))
        up = below.groupBy("part", (F.col("position") / FAN_OUT).cast("long").alias("up"), "width").agg(run.alias("run")).select(
            "part", F.col("up").alias("position"), digest(F.array_join("run.digest", "")).alias("digest"),
            F.ceil(F.col("width") / FAN_OUT).alias("width"), F.lit(len(levels)).alias("level"))
        up = materialise(up, "merkle-nodes")
        if up.isEmpty():
            break
        levels.append(up)
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.unionByName(level)
    return whole


def build_manifest(rows: DataFrame, part: str, key: str, leaf: str = "leaf", carried: Sequence[str] = ()) -> Manifest:
    """The manifest of ``rows``, whose column ``leaf`` has their digests (see ``leaf_digest``).

    Leaves of a part ascend by ``key``, null first, and equal ones by digest.  Parts ascend by
    the bytes of their names, null first.  Equal rows are separate leaves.  Without rows the root
    is null.  Of the other columns only ``carried`` ones stay beside the leaves; their names must
    not be those that the manifest and its proofs use.
    """
    if taken := RESERVED & set(carried):
        raise ValueError(f"names of the manifest's own columns: {sorted(taken)}")
    named = rows.select(F.col(part).cast("string").alias("part"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), *carried)
    leaves = materialise(_numbered(named, ["key", "leaf"]), "merkle-leaves")
    sizes = leaves.groupBy(F.col("part").alias("_part")).agg(F.count("*").alias("width"))
    lower = _grow(leaves.select("part", "position", F.col("leaf").alias("digest")).join(sizes, _same("part", "_part")).drop("_part"))
    roots = lower.where("width = 1").select("part", F.col("digest").alias("subroot")).join(sizes, _same("part", "_part"))
    whole = roots.select(F.lit(None).cast("string").alias("part"), F.col("part").alias("name"), "subroot",
                         F.col("width").alias("n_leaves"))
    parts = materialise(_numbered(whole, ["name"]).drop("part").withColumnsRenamed(
        {"name": "part", "position": "part_position"}), "merkle-parts")
    n_parts = F.lit(parts.count()).cast("long")
    upper = _grow(parts.select(F.lit(None).cast("string").alias("part"), F.col("part_position").alias("position"),
                               F.col("subroot").alias("digest"), n_parts.alias("width")))
    top = upper.where("width = 1").first()
    nodes = lower.withColumn("top", F.lit(False)).unionByName(upper.withColumn("top", F.lit(True))).drop("width")
    return Manifest(leaves, nodes, parts.withColumn("n_parts", n_parts), top and top["digest"])


def missing_nodes(positions: Iterable[int], width: int) -> Iterator[tuple[int, int]]:
    """The fewest ``(level, position)`` that prove all leaves at ``positions`` of a tree with ``width`` leaves."""
    known, level = set(positions), 0
    while width > 1:
        runs = {p // FAN_OUT for p in known}
        for run in runs:
            for p in range(run * FAN_OUT, min(run * FAN_OUT + FAN_OUT, width)):
                if p not in known:
                    yield level, p
        known, width, level = runs, -(-width // FAN_OUT), level + 1


def expand_proofs(leaves: dict[int, str], fetched: Nodes, width: int) -> dict[int, list[tuple[str, str]]]:
    """For every leaf, level by level, the digests left and right of its path, each side joined.

    ``fetched`` has the nodes that ``missing_nodes`` names; the others are derived here, once.
    """
    proofs: dict[int, list[tuple[str, str]]] = {p: [] for p in leaves}
    known, level, below = leaves, 0, {p: [p] for p in leaves}
    while width > 1:
        up: dict[int, str] = {}
        under: dict[int, list[int]] = {}
        for run in {p // FAN_OUT for p in known}:
            at = range(run * FAN_OUT, min(run * FAN_OUT + FAN_OUT, width))
            digests = [known.get(p) or fetched[level, p] for p in at]
            under[run] = []
            for k, p in enumerate(at):
                if p in known:
                    sides = "".join(digests[:k]), "".join(digests[k + 1 :])
                    for leaf in below[p]:
                        proofs[leaf].append(sides)
                    under[run] += below[p]
            up[run] = sha256("".join(digests).encode()).hexdigest()
        known, below, width, level = up, under, -(-width // FAN_OUT), level + 1
    return proofs


def _wanted(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes that one block of leaves must fetch, of its part's tree and of the top tree."""
    first = block.iloc[0]
    own = [(False, *x) for x in missing_nodes(block["position"].tolist(), int(first["n_leaves"]))]
    top = [(True, *x) for x in missing_nodes([int(first["part_position"])], int(first["n_parts"]))]
    found = pd.DataFrame(own + top, columns=["top", "level", "at"])
    return found.assign(part_position=first["part_position"], block=first["block"], part=first["part"])


def _prove(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    first = block.iloc[0]
    own: Nodes = {}
    top: Nodes = {}
    for in_top, level, at, value in zip(fetched["top"], fetched["level"], fetched["at"], fetched["digest"]):
        (top if in_top else own)[level, at] = value
    proofs = expand_proofs(dict(zip(block["position"].tolist(), block["leaf"])), own, int(first["n_leaves"]))
    place = int(first["part_position"])
    above = expand_proofs({place: first["subroot"]}, top, int(first["n_parts"]))[place]
    paths = [proofs[p] + above for p in block["position"]]
    return block.drop(columns=["n_leaves", "n_parts", "part_position", "block"]).assign(
        left=[[x for x, _ in path] for path in paths], right=[[x for _, x in path] for path in paths])


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Inclusion proofs of ``leaves``, some rows of the manifest's leaves (all by default).

    Adds ``subroot``, and ``left`` and ``right``: arrays with one entry per level up to the root,
    the digests of the siblings before and behind the path, joined.
    """
    rows = manifest.leaves if leaves is None else leaves
    parts = manifest.parts.withColumnRenamed("part", "_part")
    rows = rows.join(parts, _same("part", "_part")).withColumn("block", (F.col("position") / BLOCK).cast("long")).drop("_part")
    group = ["part_position", "block"]
    asked = rows.select(*group, "part", "position", "n_leaves", "n_parts").groupBy(*group).applyInPandas(
        _wanted, "top boolean, level int, at long, part_position long, block long, part string")
    nodes = manifest.nodes.withColumnsRenamed({"part": "_part", "top": "_top", "level": "_level"})
    tree = F.when(~F.col("top"), F.col("part"))  # the top tree has no name
    same = (F.col("at") == F.col("position")) & (F.col("level") == F.col("_level")) & (F.col("top") == F.col("_top"))
    fetched = asked.join(nodes, same & tree.eqNullSafe(F.col("_part"))).select(*group, "top", "level", "at", "digest")
    kept = rows.drop("n_leaves", "n_parts", *group)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.groupBy(*group).cogroup(fetched.groupBy(*group)).applyInPandas(
        _prove, f"{schema}, left array<string>, right array<string>")


def folded_root(leaf: Column, left: Column, right: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of a proof; the manifest's root if nothing was changed."""
    return F.aggregate(F.arrays_zip(left.alias("l"), right.alias("r")), leaf, lambda at, s: digest(F.concat(s["l"], at, s["r"])))
