"""Token files and manifests. All rows here are made up for the tests."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import manifest, token_files
from eventide.llm.tokens import default_tokenizer

ROWS = "doc_id long, text string, ids string, part int"


def expected_ids(texts, end_id):
    tokenizer = Tokenizer.from_str(default_tokenizer())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


@pytest.fixture()
def many_parts(spark):
    """Keep small partitions apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_token_files_round_trip(spark, scratch):
    texts = {i: f"Item {i}, it's {'many words ' * (i % 7)}" for i in range(-50, 400, 3)} | {5: None, 6: "", 7: " \n", 8: "long " * 20_000}
    rows = [(i, t, "own", 1) for i, t in texts.items()]
    token_files.write_token_files(spark.createDataFrame(rows, ROWS).repartition(7), scratch + "/files", default_tokenizer(), 2)
    found = token_files.read_token_files(spark, scratch + "/files").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(texts)
    start = 0
    for r, ids in zip(found, expected_ids([texts[r.doc_id] for r in found], 2), strict=True):
        assert (r.start, r.n_tokens) == (start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    parts = spark.read.parquet(scratch + "/files/parts").orderBy("part").collect()
    assert len(parts) > 1 and {p.width for p in parts} == {2}
    flat = np.concatenate([np.memmap(f"{scratch}/files/{p.name}.tokens", "<u2", "r") for p in parts])
    assert len(flat) == start and flat[found[-1].start:].tolist() == np.frombuffer(found[-1].ids, "<u4").tolist()


def test_token_files_of_odd_documents(spark, scratch):
    rows = [(None, "b", "x", 1), (None, None, None, None), (3, "a", "x", 1), (3, "a", "x", 1), (3, "", "x", 1), (-1, "c d", "x", 1)]
    token_files.write_token_files(spark.createDataFrame(rows, ROWS), scratch + "/odd", default_tokenizer(), 70_000)
    found = token_files.read_token_files(spark, scratch + "/odd").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -1, 3, 3, 3]
    assert sum(r.n_tokens for r in found) == sum(map(len, expected_ids([r[1] for r in rows], 70_000)))
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 70_000 for r in found)
    token_files.write_token_files(spark.createDataFrame([], ROWS), scratch + "/none", default_tokenizer(), 2)
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def test_document_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet").orderBy(F.col("doc_id")).collect()
    start = 0
    found = token_files.document_tokens(spark, folder).orderBy("doc_id").collect()
    for doc, r, ids in zip(docs, found, expected_ids([d.text for d in docs], 2), strict=True):
        assert tuple(r) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def plain_digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([plain_digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def beside(levels, at):
    """Digests beside the path from leaf ``at``, level by level."""
    found = []
    for nodes in levels[:-1]:
        run = at // 16 * 16
        found += [d for i, d in enumerate(nodes[run:run + 16], run) if i != at]
        at //= 16
    return found


def plain_proofs(docs):
    """The rows that ``document_proofs`` returns, by whole trees in memory."""
    def leaf(d, text):
        return plain_digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d.doc_id, d.source, d.lang, d.n_chars, text)])
    groups = {}
    for d in docs:
        groups.setdefault(d.source, []).append((d.doc_id is not None, d.doc_id or 0, leaf(d, d.text), d))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_levels([x[2] for x in sorted(groups[s], key=lambda x: x[:3])]) for s in names}
    top = plain_levels([trees[s][-1][0] for s in names])
    rows = []
    for place, s in enumerate(names):
        for at, (_, _, own, d) in enumerate(sorted(groups[s], key=lambda x: x[:3])):
            proof = plain_digest(*beside(trees[s], at), *beside(top, place))
            text = d.text
            if d.doc_id is not None and zlib.crc32(str(d.doc_id).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            rows.append((d.doc_id, own, trees[s][-1][0], top[-1][0], proof, leaf(d, text) == own))
    return rows


def by_text(rows):
    return sorted(rows, key=str)


DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def test_manifest_matches_whole_trees(spark, scratch, many_parts, monkeypatch):
    """Groups of one row, of exactly 16 and 17, and of several blocks."""
    monkeypatch.setattr(manifest, "BLOCK", 16)
    sizes = {None: 3, "": 1, "big": 700, "exact": 16, "Über": 17, **{f"s{i}": 2 for i in range(20)}}
    rows = [(i, source, "en" if i % 3 else None, i % 7 or None, f"Text {i}" if i % 11 else None)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "big", None, None, "x"), (None, "big", None, None, None), (7, "big", "en", 1, "b"), (7, "big", "en", 1, "b")]
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(scratch + "/documents.parquet")
    found = manifest.document_proofs(spark, scratch).collect()
    docs = spark.read.parquet(scratch + "/documents.parquet").collect()
    assert by_text((*r[:5], r.verified) for r in found) == by_text(plain_proofs(docs))
    assert all((r.folded_root == r.root) == r.verified for r in found) and not all(r.verified for r in found)


def test_manifest_of_few_rows(spark, scratch):
    for name, rows in (("none", []), ("one", [(1, None, None, None, "A")])):
        spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/{name}/documents.parquet")
        found = manifest.document_proofs(spark, f"{scratch}/{name}").collect()
        assert [(r.root, r.subroot, r.proof_sha256) for r in found] == [(r.leaf, r.leaf, plain_digest()) for r in found]
        assert len(found) == len(rows)


def test_missing_nodes_are_those_that_cannot_be_derived():
    for first, last, n in ((0, 0, 1), (0, 15, 16), (5, 40, 300), (256, 299, 300), (3, 3, 5000)):
        fetched, size = manifest.missing_nodes(first, last, n), n
        held = set(range(first, last + 1))
        for level in range(10):
            needed = {at for i in held for at in range(i // 16 * 16, min(size, i // 16 * 16 + 16))} if size > 1 else set()
            assert {at for lv, at in fetched if lv == level} == needed - held
            held, size = {i // 16 for i in held}, -(-size // 16)
