"""A manifest of Merkle trees over a table, with a proof for every row.

Every row is a leaf, named by a digest of its values. Rows of one group form a tree: 16 consecutive nodes at a time
are digested into one, until one is left, the group's root. The roots of all groups form the top tree in the same way, and
its root stands for the whole table. Whoever knows that root can verify a single row with the row's proof: the digests
beside its path.

Digests are SHA-256 in lower-case hex. A digest of several values covers their texts one after the other.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.tables import id_bucket, lower_ascii, stored, table, table_of
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Nodes that are digested into one.
RUN = 16
#: Leaves whose proofs are made together. A power of ``RUN``.
BLOCK = RUN ** 3
#: Characters of a digest.
DIGEST = 64
#: The tree over all groups. No group has this name.
TOP = "top"

_WANTED = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("top_at", pa.int64()), ("top_n", pa.int64()),
                     ("other", pa.string()), ("level", pa.int32()), ("at", pa.int64())])


def row_digest(columns: list[Column]) -> Column:
    """Digest of values: each as its length in UTF-8 bytes, a colon and its text, or as ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place in its ``tree`` by ``order``, from 0, and ``n``, the number of rows there.

    A tree may hold any share of all rows: rows are dealt to partitions by ranges of (tree, order), and a row's place is
    that in its partition plus the rows of its tree in earlier ones.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_id", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_id", 33).alias("_part")
    pieces = placed.groupBy("tree", part).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(tree).alias("n"))
    return (placed.withColumn("_part", F.shiftright("_id", 33)).join(starts, ["tree", "_part"])
            .withColumn("at", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift"))


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, at, n, digest): ``tree, level, at, n, digest``.

    ``n`` is the number of nodes on the level. Every pass digests one level of all trees to a sixteenth of the nodes.
    """
    top = leaves.select("tree", F.lit(0).alias("level"), "at", "n", "digest")
    run = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda node: node["digest"])
    nodes, level = top, 0
    while True:
        level += 1
        top = stored(top.filter("n > 1")
                     .groupBy("tree", F.floor(F.col("at") / RUN).alias("at"), F.ceil(F.col("n") / RUN).alias("n"))
                     .agg(F.sha2(F.array_join(run, ""), 256).alias("digest"))
                     .select("tree", F.lit(level).alias("level"), "at", "n", "digest"), "nodes")
        if top.isEmpty():
            return nodes
        nodes = nodes.unionByName(top)


def missing_nodes(first: int, last: int, n: int) -> list[tuple[int, int]]:
    """What the holder of the leaves ``first`` to ``last`` of ``n`` lacks to prove each of them: (level, place) of nodes.

    These are the other nodes of every run that the holder's nodes reach into. All else can be derived.
    """
    missing, level = [], 0
    while n > 1:
        start, end = first // RUN * RUN, min(n, (last // RUN + 1) * RUN)
        missing += [(level, at) for at in range(start, end) if not first <= at <= last]
        first, last, n, level = first // RUN, last // RUN, -(-n // RUN), level + 1
    return missing


def climb(first: int, digests: list[str], n: int, fetched: dict[tuple[int, int], str]) -> tuple[list[tuple[int, list[str]]], str]:
    """Derive the levels above the consecutive leaves from ``first`` on, and the root.

    A level is its first node's place, and for each node the digests beside it in its run, as one text.
    """
    from hashlib import sha256
    levels: list[tuple[int, list[str]]] = []
    while n > 1:
        last = first + len(digests) - 1
        start, end = first // RUN * RUN, min(n, (last // RUN + 1) * RUN)
        nodes = ([fetched[len(levels), at] for at in range(start, first)] + digests
                 + [fetched[len(levels), at] for at in range(last + 1, end)])
        runs = ["".join(nodes[at:at + RUN]) for at in range(0, len(nodes), RUN)]
        levels.append((start, [run[:at] + run[at + DIGEST:] for run in runs for at in range(0, len(run), DIGEST)]))
        first, digests, n = start // RUN, [sha256(run.encode()).hexdigest() for run in runs], -(-n // RUN)
    return levels, digests[0]


def _path(at: int, levels: list[tuple[int, list[str]]]) -> tuple[list[int], list[str]]:
    """A leaf's place in its run on each level, and what stands beside it there."""
    places, beside = [], []
    for start, others in levels:
        places.append(at % RUN)
        beside.append(others[at - start])
        at //= RUN
    return places, beside


def _want(batches):
    """Name the nodes that each block of leaves has to fetch, from its own tree and from the top tree."""
    for batch in batches:
        out: dict[str, list] = {f.name: [] for f in _WANTED}
        for b in batch.to_pylist():
            own = [(b["tree"], *node) for node in missing_nodes(b["first"], b["last"], b["n"])]
            for node in own + [(TOP, *node) for node in missing_nodes(b["top_at"], b["top_at"], b["top_n"])]:
                for name, value in zip(out, (b["tree"], b["block"], b["top_at"], b["top_n"], *node), strict=True):
                    out[name].append(value)
        yield table_of(_WANTED, **out)


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Prove the leaves of one block."""
    leaves = leaves.sort_by("at")
    nodes: tuple[dict, dict] = ({}, {})
    # A block without anything to fetch belongs to the only tree.
    top_at, top_n = 0, 1
    for node in fetched.to_pylist():
        nodes[node["other"] == TOP][node["level"], node["at"]] = node["found"]
        top_at, top_n = node["top_at"], node["top_n"]
    places_of = leaves.column("at").to_pylist()
    levels, group_root = climb(places_of[0], leaves.column("digest").to_pylist(), leaves.column("n")[0].as_py(), nodes[False])
    top_levels, root = climb(top_at, [group_root], top_n, nodes[True])
    top_places, top_beside = _path(top_at, top_levels)
    places, proofs = [], []
    for at in places_of:
        own, beside = _path(at, levels)
        places.append(own + top_places)
        proofs.append(beside + top_beside)
    for name, values, kind in (("group_root", [group_root] * len(leaves), pa.string()), ("root", [root] * len(leaves), pa.string()),
                               ("places", places, pa.list_(pa.int32())), ("proof", proofs, pa.list_(pa.string()))):
        leaves = leaves.append_column(name, pa.array(values, kind))
    return leaves


def proven_rows(rows: DataFrame, group: Column, order: list[str]) -> DataFrame:
    """Add to rows with a ``digest`` what proves them part of the whole table.

    Rows of a ``group`` are ordered by ``order``, groups by their names' UTF-8 bytes; null comes first in both. Rows
    that tie are ordered by their digests. Adds ``group_root``, ``root`` and a proof for :func:`folded`: for each level
    up to the root, ``proof`` holds the digests beside the path and ``places`` the place between them.

    Blocks of consecutive leaves are proven together. Each block works out which nodes it can't derive itself, fetches
    these in one join, derives the rest once for all its leaves, and reads their proofs from that. ``rows`` may not
    have columns named ``tree``, ``at``, ``n`` or ``block``.
    """
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")))
    leaves = numbered(named, [*order, "digest"]).withColumn("block", F.floor(F.col("at") / BLOCK))
    nodes = tree_nodes(leaves)
    roots = nodes.filter("n = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest")
    groups = numbered(roots, ["name"])
    blocks = (leaves.groupBy("tree", "block", "n").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .join(groups.select(F.col("name").alias("tree"), F.col("at").alias("top_at"), F.col("n").alias("top_n")), "tree"))
    wanted = blocks.mapInArrow(_want, "tree string, block long, top_at long, top_n long, other string, level int, at long")
    store = nodes.unionByName(tree_nodes(groups)).select(F.col("tree").alias("other"), "level", "at", F.col("digest").alias("found"))
    fetched = wanted.join(store, ["other", "level", "at"])
    schema = T.StructType([*leaves.schema, *[T.StructField(name, kind) for name, kind in (
        ("group_root", T.StringType()), ("root", T.StringType()), ("places", T.ArrayType(T.IntegerType())),
        ("proof", T.ArrayType(T.StringType())))]])
    return (leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_prove, schema)
            .drop("tree", "at", "n", "block"))


def folded(digest: Column, places: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    steps = F.zip_with(places, proof, lambda place, beside: F.struct((place * DIGEST).alias("before"), beside.alias("beside")))
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(
        step["beside"].substr(F.lit(1), step["before"]), node,
        step["beside"].substr(step["before"] + 1, F.length(step["beside"]))), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, roots and proof of every row of ``documents``, tried on a damaged copy.

    In every fifth copy, by a hash of the id, the letters A to Z of the text are lower-cased. ``folded_root`` is what
    the copy's digest and the row's proof lead to; the copy is ``verified`` if that is the table's root.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    docs = table(spark, data_dir, "documents")
    damaged = F.when(id_bucket("doc_id", 5) == 0, row_digest([*columns, lower_ascii("text")]))
    leaf = row_digest([*columns, F.col("text")])
    leaves = docs.select("doc_id", "source", leaf.alias("digest"), damaged.alias("_copy"))
    proven = proven_rows(leaves, F.col("source"), ["doc_id"])
    root = folded(F.coalesce("_copy", "digest"), F.col("places"), F.col("proof"))
    return (proven.select("doc_id", F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), "root",
                          F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
