"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows form one tree for each group (a language), in the order of their ids.  Every
``FANOUT`` consecutive nodes of a level have a parent, the hash of their hashes, up to
the group's root; the groups' roots form a last tree, whose root stands for the dataset.

A proof for a row lists the siblings that lead from it to the root.  Proofs are made as
an octopus multiproof: rows that lie close together share most of the nodes they need,
so a partition of rows first works out the smallest set of nodes that none of its own
rows yields, fetches each of them once, derives the nodes its rows share, and takes the
proof of every single row from there.

Nodes have a ``tree`` (the group's number), a ``level`` (0 for rows), a ``place`` in the
level and a ``hash``.  In the last tree, a group's number is its place.

Defined results for odd rows: a null value is written as ``-`` and differs from any text;
a missing group is a group of its own, the first; rows that share an id are ordered by
their hash; an empty table has no rows and no root; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import saved

FANOUT = 8
#: Levels that one task builds at once, and the rows it holds for that: ``FANOUT ** LEVELS``.
LEVELS = 4
SPAN = FANOUT**LEVELS

NODES = "tree int, level int, place long, hash string"
_IN_SPAN = f"place div {SPAN} AS span"


def leaf_hash(*columns: Column | str) -> Column:
    """The hash of a row: every value with its length in bytes before it, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash_of(hashes: list[str]) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def sizes(n: int) -> list[int]:
    """The number of nodes on every level of a tree with ``n`` rows, from the rows to the root."""
    out = [n]
    while out[-1] > 1:
        out.append(-(-out[-1] // FANOUT))
    return out


def siblings(place: int, size: int) -> range:
    """The places that share a parent with ``place`` on a level of ``size`` nodes."""
    first = place - place % FANOUT
    return range(first, min(first + FANOUT, size))


def missing_nodes(places: set[int], n: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, place) that complete the proofs of the given rows of a tree."""
    out = []
    for level, size in enumerate(sizes(n)[:-1]):
        parents = {p // FANOUT for p in places}
        out += [(level, s) for p in sorted(parents) for s in siblings(p * FANOUT, size) if s not in places]
        places = parents
    return out


# ---------------------------------------------------------------- building

def _placed(rows: DataFrame) -> DataFrame:
    """Rows with their ``tree``, their ``place`` in it and the tree's number of rows, ``n``.

    Places are counted within sorted ranges of rows and added up over the ranges, so no
    group has to fit into one task.
    """
    order = ["group", "id", "hash"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # This number grows by one from row to row, and has the range's number in its upper bits.
    counted = saved(ranges.withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    counted = counted.withColumn("range", F.shiftright("row", 33))
    starts = counted.groupBy("group", "range").agg(F.count("*").alias("rows"), F.min("row").alias("first_row"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        F.col("group").alias("g"), F.col("range").alias("r"), F.sum("rows").over(whole).alias("n"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_row")).alias("shift"),
    )
    starts = saved(starts, "manifest-ranges")
    groups = starts.select(F.col("g").alias("of")).distinct()  # few: one row for each group
    trees = groups.withColumn("tree", (F.row_number().over(Window.orderBy("of")) - 1).cast("int"))
    known = saved(starts.join(trees, F.expr("g <=> of")).drop("of"), "manifest-trees")
    placed = counted.join(known, F.expr("group <=> g AND range = r"))
    return placed.select("id", "hash", "received", "tree", F.expr("row + shift").alias("place"), "n")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of the next ``LEVELS`` levels above those of ``level``, which have ``tree``, ``place``, ``hash``, ``n``."""

    def build(span: pa.Table) -> pa.Table:
        tree, n = span["tree"][0].as_py(), span["n"][0].as_py()
        at = dict(zip(span["place"].to_pylist(), span["hash"].to_pylist()))
        out = {"tree": [], "level": [], "place": [], "hash": []}
        for step, size in enumerate(sizes(n)[level : level + LEVELS]):
            if size == 1:
                break
            at = {p // FANOUT: _hash_of([at[s] for s in siblings(p, size)]) for p in at if p % FANOUT == 0}
            for place, value in at.items():
                for column, cell in zip(out.values(), (tree, level + step + 1, place, value)):
                    column.append(cell)
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.string())
        return pa.table([pa.array(c, k) for c, k in zip(out.values(), kinds)], list(out))

    return nodes.selectExpr("*", _IN_SPAN).groupBy("tree", "span").applyInArrow(build, NODES)


def _inner_nodes(rows: DataFrame, most: int) -> DataFrame:
    """All nodes above the rows of the trees, of which the largest has ``most`` rows."""
    level, below = 0, rows.select("tree", "place", "hash", "n")
    found = rows.sparkSession.createDataFrame([], NODES)
    trees = rows.select("tree", "n").distinct()
    while level < len(sizes(most)) - 1:
        new = saved(_parents(below, level), "manifest-nodes")
        found = found.unionByName(new)
        level += LEVELS
        below = new.where(F.col("level") == level).join(trees, "tree").select("tree", "place", "hash", "n")
    return found


# ---------------------------------------------------------------- proofs

def fold(value: str, place: int, n: int, proof: list[str]) -> str:
    """The root that a row's hash and its proof lead to."""
    used = 0
    for size in sizes(n)[:-1]:
        run = siblings(place, size)
        others = proof[used : used + len(run) - 1]
        used += len(others)
        at = place - run[0]
        value = _hash_of([*others[:at], value, *others[at:]])
        place //= FANOUT
    return value


def _proofs_of(places: list[int], hashes: list[str], n: int, fetched: dict) -> list[list[str]]:
    """The proof of each row of a partition, from its own hashes and the fetched nodes."""
    level_sizes = sizes(n)
    known = defaultdict(dict)
    for (level, place), value in fetched.items():
        known[level][place] = value
    known[0].update(zip(places, hashes))
    derived = set(places)
    for level, size in enumerate(level_sizes[:-1]):
        derived = {p // FANOUT for p in derived}
        for p in derived:
            known[level + 1][p] = _hash_of([known[level][s] for s in siblings(p * FANOUT, size)])
    proofs = []
    for place in places:
        proof = []
        for level, size in enumerate(level_sizes[:-1]):
            proof += [known[level][s] for s in siblings(place, size) if s != place]
            place //= FANOUT
        proofs.append(proof)
    return proofs


def _fetched(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that each partition (``tree``, ``span``) of rows needs from elsewhere."""

    def needed(key: tuple, span: pa.Table) -> pa.Table:
        found = missing_nodes(set(span["place"].to_pylist()), span["n"][0].as_py())
        columns = {
            "tree": pa.array([key[0].as_py()] * len(found), pa.int32()),
            "span": pa.array([key[1].as_py()] * len(found), pa.int64()),
            "level": pa.array([level for level, _ in found], pa.int32()),
            "place": pa.array([place for _, place in found], pa.int64()),
        }
        return pa.table(columns)

    asked = rows.select("tree", "span", "place", "n").groupBy("tree", "span")
    wanted = saved(asked.applyInArrow(needed, "tree int, span long, level int, place long"), "manifest-asked")
    return wanted.join(nodes, ["tree", "level", "place"])


def _proven(rows: DataFrame, nodes: DataFrame, above: DataFrame | None = None, keep_proofs: bool = True) -> DataFrame:
    """Rows with their proofs.

    ``above`` has, for each tree, its root's ``hash`` and the ``proof`` and number of rows
    ``n`` of the tree that this root belongs to.
    """
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, hash string, subroot string, root string, proof_hash string, folded_root string"
    schema += ", proof array<string>" * keep_proofs

    def expand(key: tuple, span: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, n = key[0].as_py(), span["n"][0].as_py()
        others, upper = {}, None
        for row in fetched.to_pylist():
            if row["proof"] is None:
                others[row["level"], row["place"]] = row["hash"]
            else:
                upper = row
        places, hashes, received = (span[c].to_pylist() for c in ("place", "hash", "received"))
        proofs = _proofs_of(places, hashes, n, others)
        folded = [fold(value, place, n, proof) for value, place, proof in zip(received, places, proofs)]
        subroot = root = fold(hashes[0], places[0], n, proofs[0])
        if upper:
            root = fold(subroot, tree, upper["n"], upper["proof"])
            folded = [root if f == subroot else fold(f, tree, upper["n"], upper["proof"]) for f in folded]
            proofs = [proof + upper["proof"] for proof in proofs]
        columns = {
            "id": span["id"], "hash": span["hash"], "subroot": pa.array([subroot] * len(places)),
            "root": pa.array([root] * len(places)), "proof_hash": pa.array(map(_hash_of, proofs)),
            "folded_root": pa.array(folded),
        }
        if keep_proofs:
            columns["proof"] = pa.array(proofs, pa.list_(pa.string()))
        return pa.table(columns)

    rows = rows.selectExpr("*", _IN_SPAN)
    fetched = _fetched(rows, nodes).select(
        "tree", "span", "level", "place", "hash", F.lit(None).cast("array<string>").alias("proof"), F.lit(0).cast("long").alias("n")
    )
    if above is not None:
        on_top = rows.select("tree", "span").distinct().join(above, "tree")
        fetched = fetched.unionByName(on_top.select(
            "tree", "span", F.lit(0).alias("level"), F.lit(0).cast("long").alias("place"), "hash", "proof", "n"
        ))
    fetched = saved(fetched, "manifest-fetched")
    return rows.groupBy("tree", "span").cogroup(fetched.groupBy("tree", "span")).applyInArrow(expand, schema)


def verified(rows: DataFrame, keep_proofs: bool = False) -> DataFrame:
    """Every row's proof in the manifest, and whether the copy received of it is unchanged.

    ``rows`` has ``group``, ``id``, ``hash`` (see ``leaf_hash``) and ``received``, the hash
    of the copy to check; rows without one belong to the manifest but are not checked.
    Returns ``id``, ``hash``, ``subroot`` (the group's root), ``root``, ``proof_hash`` (the
    hash of the row's siblings, from the lowest level up), ``folded_root`` (where the copy
    leads with these siblings) and ``verified``; with ``keep_proofs`` also the siblings
    themselves, as ``proof``.
    """
    placed = saved(_placed(rows), "manifest-places")
    most = placed.agg(F.max("n")).first()[0] or 0
    leaves = placed.select("tree", F.lit(0).alias("level"), "place", "hash")
    nodes = leaves.unionByName(_inner_nodes(placed, most))
    # The root of a tree is its only node on the highest level.
    roots = saved(nodes.groupBy("tree").agg(F.max_by("hash", "level").alias("hash")), "manifest-roots")
    n_trees = roots.count()
    tops = roots.select(F.col("tree").alias("id"), "hash", F.col("hash").alias("received"), F.lit(0).alias("tree"),
                        F.col("tree").cast("long").alias("place"), F.lit(n_trees).cast("long").alias("n"))
    top_nodes = tops.select("tree", F.lit(0).alias("level"), "place", "hash").unionByName(_inner_nodes(tops, n_trees))
    above = _proven(tops, top_nodes).select(
        F.col("id").alias("tree"), "hash", "proof", F.lit(n_trees).cast("long").alias("n")
    )
    proven = _proven(placed.where("received IS NOT NULL"), nodes, saved(above, "manifest-top"), keep_proofs)
    return proven.withColumn("verified", F.expr("folded_root = root"))
