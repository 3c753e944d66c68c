"""Near-duplicate documents by a chosen-path similarity join on word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import slices, stored, table, table_of, with_row_key
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Minwise tokens kept for each document; the trees choose among them.
TOKENS = 48
#: Nodes of a tree with up to this many documents are compared exhaustively.
LEAF = 4096
#: Levels of branching before documents that stay together are paired by their rarest shingles.
LEVELS = 4
#: Documents that may share a rare shingle, and counters that tell which shingles are rare.
FEW, COUNTERS = 256, 1 << 20
#: Bytes of shingle sets in one Arrow batch.
BATCH_BYTES = 64 << 20

_PROFILE = pa.schema([("_id", pa.int64()), ("n_shingles", pa.int64()), ("_set", pa.binary()), ("_tokens", pa.binary())])
_SETS = pa.schema([("_cluster", pa.int64()), ("_id", pa.int64()), ("_shingles", pa.binary())])
_MEMBERS = pa.schema([("_cluster", pa.int64()), ("_id", pa.int64())])
_COUNTS = pa.schema([("counter", pa.int64()), ("n", pa.int64())])
_RARE = pa.schema([("_shingle", pa.int64()), ("_id", pa.int64()), ("_first", pa.bool_())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingles(text: bytes | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of ``text``.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer
    words has its whole word sequence as one shingle, a text without words none.
    ``known`` holds the hashes of words met before.
    """
    words = text.lower().split() if text else ()
    if not words:
        return np.empty(0, np.uint64)
    for word in set(words).difference(known):
        known[word] = _word_hash(word)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - width + 1 + i])
    return np.unique(total)


def _word_hash(word: bytes) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(word)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """``TOKENS`` minwise tokens; two sets agree in each with their Jaccard similarity as probability."""
    odd = _mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    high = (hashes ^ (hashes >> np.uint64(31)))
    return np.array([(high * m >> np.uint64(32)).min() for m in odd], np.uint32)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch, "_text"):
                sizes, sets, tokens = [], [], []
                for text in part.column("_text").to_pylist():
                    found = shingles(text, width, known)
                    sizes.append(len(found))
                    sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    tokens.append(minwise_tokens(found).tobytes() if len(found) else None)
                    if len(known) > 1_000_000:
                        known.clear()
                yield table_of(_PROFILE, _id=part.column("_id"), n_shingles=sizes, _set=sets, _tokens=tokens)
    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if held and held[-1].column(key)[0].as_py() != keys[lo]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def _clusters(similarity: float):
    """Split each leaf into clusters that estimated similarities connect.

    The estimate may fall short of the truth, so its limit lies five standard
    deviations below ``similarity``. Equal clusters from different trees get one key.
    """
    limit = similarity - 5 * math.sqrt(similarity * (1 - similarity) / TOKENS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, members = [], []
        for group in _groups(batches, "_node"):
            ids = group.column("_id").to_numpy()
            if len(ids) < 2:
                continue
            sizes = group.column("n_shingles").to_numpy()
            tokens = np.frombuffer(b"".join(group.column("_tokens").to_pylist()), np.uint32).reshape(len(ids), TOKENS)
            left = np.arange(len(ids))
            while len(left) > 1:
                cluster, left = left[:1], left[1:]
                edge = cluster
                while len(edge) and len(left):
                    here, edge = edge[0], edge[1:]
                    near = (tokens[left] == tokens[here]).mean(axis=1) >= limit
                    near &= np.minimum(sizes[left], sizes[here]) >= similarity * np.maximum(sizes[left], sizes[here])
                    cluster, edge = np.concatenate([cluster, left[near]]), np.concatenate([edge, left[near]])
                    left = left[~near]
                if len(cluster) > 1:
                    own = np.sort(ids[cluster])
                    clusters.append(np.full(len(own), _mix(own.view(np.uint64) + np.uint64(len(own))).sum().view(np.int64)))
                    members.append(own)
            if len(members) > 5000:
                yield table_of(_MEMBERS, _cluster=np.concatenate(clusters), _id=np.concatenate(members))
                clusters, members = [], []
        if members:
            yield table_of(_MEMBERS, _cluster=np.concatenate(clusters), _id=np.concatenate(members))
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch, "_text"):
                keys, ids, sets, size = [], [], [], 0
                for i, text, clusters in zip(*(part.column(c).to_pylist() for c in ("_id", "_text", "_in")), strict=True):
                    found = shingles(text, width, known).tobytes()
                    for cluster in clusters:
                        keys.append(cluster)
                        ids.append(i)
                        sets.append(found)
                        size += len(found)
                        if size > BATCH_BYTES:
                            yield table_of(_SETS, _cluster=keys, _id=ids, _shingles=sets)
                            keys, ids, sets, size = [], [], [], 0
                    if len(known) > 1_000_000:
                        known.clear()
                yield table_of(_SETS, _cluster=keys, _id=ids, _shingles=sets)
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose ``100 * intersection >= percent * union``.

    A set is compared with every other one outside its group. Sets in small groups go
    first, and the comparison ends when one group alone has sets left to compare: any link still
    unseen would then lie inside that group.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group, todo, marked = np.arange(len(sets)), np.ones(len(sets), bool), np.zeros(codes.max() + 1, np.int64)
    while True:
        members, waiting = np.bincount(group, minlength=len(sets)), np.flatnonzero(todo)
        if len(np.unique(group[waiting])) < 2:
            return
        one = waiting[np.argmin(members[group[waiting]])]
        own = codes[starts[one]:starts[one] + sizes[one]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        todo[one] = False
        near = (100 * shared >= percent * (sizes + sizes[one] - shared)) & (group != group[one])
        for other in np.flatnonzero(near):
            if group[other] != group[one]:
                yield int(one), int(other)
                group[group == group[other]] = group[one]


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "_cluster"):
            ids = group.column("_id").to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in group.column("_shingles").to_pylist()]
            if found := list(linked_sets(sets, percent)):
                yield table_of(_LINKS, a=[ids[i] for i, _ in found], b=[ids[j] for _, j in found])
    return run


def _shingle_counts(width: int):
    """How many shingles of a task's texts fall to each of ``COUNTERS`` counters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column("_text").to_pylist():
                np.add.at(counts, _counter(shingles(text, width, known)), 1)
                if len(known) > 1_000_000:
                    known.clear()
        used = np.flatnonzero(counts)
        yield table_of(_COUNTS, counter=used, n=counts[used])
    return run


def _counter(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(COUNTERS)).astype(np.int64)


def rarest(found: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set that any similar set must meet, and how many of them suffice for a larger one.

    Two sets that share ``k`` shingles share one of the first ``size - k + 1`` of each, in any order that is the same
    for all sets. A set similar to this one shares ``percent`` of this one's size at least; one that is as large or larger
    shares ``2 * percent / (100 + percent)`` of it.
    """
    size = len(found)
    order = np.lexsort((found, counts[_counter(found)]))
    return found[order[:size + 1 + -percent * size // 100]], size + 1 + -2 * percent * size // (100 + percent)


def _rarest(width: int, percent: int, counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for i, text in zip(batch.column("_id").to_pylist(), batch.column("_text").to_pylist(), strict=True):
                rare, first = rarest(shingles(text, width, known), counts, percent)
                yield table_of(_RARE, _shingle=rare.view(np.int64), _id=np.full(len(rare), i), _first=np.arange(len(rare)) < first)
                if len(known) > 1_000_000:
                    known.clear()
    return run


def _by_rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Leaves for documents that share so much text that branching can't part them.

    Each pair above the limit shares one of the rarest shingles of both, so documents with a common passage meet
    only over what else they share. Shingles in the same documents form one leaf. Where even the rarest
    shingles of a document are in more than ``FEW`` others, nearly all of its text is common: such documents are compared, in
    blocks, with all that hold a frequent shingle among their rarest.
    """
    counts = np.zeros(COUNTERS, np.int64)
    total = texts.mapInArrow(_shingle_counts(width), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[total.column("counter").to_numpy()] = total.column("n").to_numpy()
    rare = stored(texts.mapInArrow(_rarest(width, percent, counts), "_shingle long, _id long, _first boolean"), "rare")
    shared = rare.groupBy("_shingle").agg(F.count(F.lit(1)).alias("_size"), F.expr("bit_xor(xxhash64(_id))").alias("_who"),
                                          F.max("_first").alias("_any")).where("_size > 1 AND _any")
    met = stored(rare.join(shared, "_shingle").selectExpr("_id", "_first", f"IF(_size <= {FEW}, xxhash64(_size, _who), NULL) AS _node")
                 .groupBy("_node", "_id").agg(F.max("_first").alias("_first")), "met")
    frequent = met.where("_node IS NULL")
    all_of, first_of = frequent.agg(F.count(F.lit(1)), F.count_if("_first")).first()
    across, down = max(1, math.ceil(2 * all_of / LEAF)), max(1, math.ceil(2 * first_of / LEAF))
    block = "pmod(xxhash64(_id), {})"
    every = frequent.selectExpr("_id", f"{block.format(across)} AS _across", f"explode(sequence(0, {down - 1})) AS _down")
    firsts = frequent.where("_first").selectExpr("_id", f"explode(sequence(0, {across - 1})) AS _across", f"{block.format(down)} AS _down")
    blocks = every.unionByName(firsts.select("_id", F.col("_across").cast("long"), "_down")) if first_of else every.limit(0)
    return met.where("_node IS NOT NULL").select("_node", "_id").union(
        blocks.selectExpr("xxhash64('blocks', cast(_across AS long), cast(_down AS long)) AS _node", "_id").distinct())


def _leaves(tokens: DataFrame, texts: DataFrame, width: int, percent: int, recall: float) -> DataFrame:
    """Branch the documents by chosen minwise tokens until the nodes are small.

    A tree's root branches by one token. A pair of the given similarity stays together in
    it with that probability, so ``trees`` independent trees miss it with at most
    ``1 - recall``. Larger nodes branch by two tokens at once, which keeps the chance of staying
    together from fading with depth. Documents that stay together through all levels are
    nearly equal or share a long passage. Those of all trees are paired exactly, by their rarest shingles.
    """
    trees = math.ceil(math.log(1 - recall) / math.log(1 - percent / 100))
    token = "substring(_tokens, 1 + 4 * {}, 4)"
    nodes = tokens.selectExpr("_id", "_tokens", f"explode(sequence(0, {trees - 1})) AS _tree").selectExpr(
        "_id", "_tree", f"xxhash64(_tree, {token.format('_tree')}) AS _node")
    done = []
    for level in range(1, LEVELS + 1):
        sizes = nodes.groupBy("_node").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
        nodes = stored(nodes.join(sizes, "_node"), "nodes")
        done.append(nodes.where(F.col("_size") <= LEAF).select("_node", "_id"))
        large = nodes.where(F.col("_size") > LEAF)
        if large.isEmpty():
            break
        if level == LEVELS:
            together = stored(large.select("_id").distinct(), "together")
            done.append(_by_rare_shingles(_possible(texts, together).join(together, "_id", "left_semi"), width, percent))
            break
        chosen = f"cast({trees} + pmod(xxhash64(_node, _branch), {TOKENS - trees}) AS int)"
        nodes = (large.selectExpr("_id", "_tree", "_node", "explode(array(0, 1)) AS _branch").join(tokens, "_id")
                 .selectExpr("_id", "_tree", f"xxhash64(_node, _branch, {token.format(chosen)}) AS _node"))
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.union(more)
    return leaves


def _possible(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most texts whose ``_id`` isn't in ``wanted``, so that a join need not move them.

    Hashed ids set bits in up to 4096 maps of 4 KB each, whatever the number of ids.
    """
    slot = "pmod(xxhash64(_id), 134217728)"
    maps = (wanted.selectExpr(f"shiftright({slot}, 15) AS _map", f"{slot} & 32767 AS _bit")
            .groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = f"cast(conv(hex(substring(_bits, cast(shiftright({slot} & 32767, 3) AS int) + 1, 1)), 16, 10) AS int)"
    return (texts.withColumn("_map", F.expr(f"shiftright({slot}, 15)")).join(F.broadcast(maps), "_map")
            .where(f"bit_get({byte}, cast({slot} & 7 AS int)) = 1").select(*texts.columns))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, recall: float = 0.99999) -> DataFrame:
    """Group documents that nearly equal copies connect.

    Two documents are linked when ``100 * shared >= percent * all`` of their distinct
    ``width``-word shingles. Documents with equal sets are joined first and compared once.
    Trees of chosen minwise tokens then bring similar sets together, estimates
    from the tokens split each small node into clusters, and full sets confirm the links
    inside a cluster. ``recall`` is the chance to meet a pair at the very limit.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (true for that smallest id). Null texts and
    texts without words have no shingles and are linked with nothing. Ids are integers. Rows that repeat
    an id are one document and share its component. Rows with a null id stay alone, with a null
    component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    found = stored(texts.mapInArrow(_profiles(width), "_id long, n_shingles long, _set binary, _tokens binary"),
                   "profiles")
    distinct = stored(found.where("_set IS NOT NULL AND _id IS NOT NULL").groupBy("_set").agg(
        F.min("_id").alias("_id"), F.min("n_shingles").alias("n_shingles"), F.min("_tokens").alias("_tokens")), "sets")

    leaves = _leaves(distinct.select("_id", "_tokens"), texts, width, percent, recall)
    members = (leaves.join(distinct.select("_id", "n_shingles", "_tokens"), "_id")
               .repartition("_node").sortWithinPartitions("_node", "_id")
               .select("_node", "_id", "n_shingles", "_tokens")
               .mapInArrow(_clusters(percent / 100), "_cluster long, _id long"))
    clusters = stored(members.distinct().groupBy("_id").agg(F.collect_set("_cluster").alias("_in")), "clusters")
    links = (_possible(texts, clusters).join(clusters, "_id").dropDuplicates(["_id"])
             .mapInArrow(_sets(width), "_cluster long, _id long, _shingles binary")
             .repartition("_cluster").sortWithinPartitions("_cluster", "_id")
             .mapInArrow(_links(percent), "a long, b long"))
    groups = connected_components(links)

    copies = (distinct.select("_set", F.col("_id").alias("_first"))
              .join(groups, F.col("_first") == F.col("node"), "left")
              .select("_set", F.coalesce("component", "_first").alias("_component")))
    own = F.coalesce("_component", "_id")
    return (found.join(copies, "_set", "left")
            .select(F.col("_id").alias(id_col), "n_shingles", F.when(F.col("_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by three-word shingles at 85% similarity."""
    return near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", **options: int) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by a key of their own, so ids may repeat or be null. A null id counts as the largest.
    """
    rows, key = with_row_key(docs)
    groups = stored(near_duplicates(rows, key, **options).select(key, "component_id"), "groups")
    order = F.struct(F.col("_order").isNull().alias("none"), F.col("_order").alias("id"), F.col(key).alias("row"))
    firsts = (groups.join(rows.select(key, F.col(id_col).alias("_order")), key)
              .groupBy("component_id").agg(F.min(order).alias("_first")).select(F.col("_first.row").alias(key)))
    copies = groups.select(key).join(firsts, key, "left_anti")
    return rows.join(copies, key, "left_anti").select(*docs.columns)
