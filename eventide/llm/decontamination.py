"""Finding test items of benchmarks in training documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import slices, table, table_of, with_row_key
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Words in a seed, and characters of test items that one pass over the documents looks for.
SEED, PASS_CHARS = 3, 8_000_000
#: Scores of the alignment: an equal word, a replaced word, a word more or less.
MATCH, REPLACED, GAP = 2, -1, -1

_HITS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("start_word", pa.int64()),
                   ("end_word", pa.int64())])
#: Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = ("\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
             "\uff66-\uff9f\U00020000-\U0003ffff")
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|(?!\W)[{_UNSPACED}]")
_CHARACTER = re.compile(f"[{_UNSPACED}]")
#: Ends of lines, sentences and clauses.
_BREAK = re.compile(r"[.!?:;…]+(?!\w)|[\n\r。！？；：]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case; punctuation doesn't count.

    In scripts written without spaces each character is a word.
    """
    return _WORD.findall(text.lower()) if text else []


def length_of(words: list[str]) -> float:
    """Number of words; a character of a script without spaces says about half as much as a word."""
    return len(words) - sum(map(bool, map(_CHARACTER.match, words))) / 2


class Benchmark:
    """Test items as word numbers, with the rare n-grams that lead to them.

    An n-gram is rare unless each of its words is common, that is, stands in a twentieth of all items and
    in 20 at least. An item without rare n-grams is found by all of its n-grams. Items too short for an n-gram are
    kept as ``phrases``.
    """

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        split = [(i, words_of(text)) for i, text in items]
        texts = [(i, words) for i, words in split if length_of(words) >= SEED]
        self.phrases: dict[tuple[str, ...], list[int]] = defaultdict(list)
        for i, words in split:
            if 0 < length_of(words) < SEED:
                self.phrases[tuple(words)].append(i)
        self.phrase_sizes = sorted(set(map(len, self.phrases)))
        spread = Counter(w for _, words in texts for w in set(words))
        common = {w for w, n in spread.items() if n >= max(20, len(texts) / 20)}
        self.known = {w: k for k, w in enumerate(spread, 1)}
        self.ids = [i for i, _ in texts]
        self.words = [np.array([self.known[w] for w in words], np.int64) for _, words in texts]
        #: Share of each item that a seed and a half makes up; less would be any phrase that a short item shares with a text.
        self.least = [min(1.0, 1.5 * SEED / length_of(words)) for _, words in texts]
        seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, (_, words) in enumerate(texts):
            places = range(len(words) - SEED + 1)
            rare = [p for p in places if not common.issuperset(words[p:p + SEED])]
            codes = self.codes(self.words[item])
            for place in rare or places:
                seeds[int(codes[place])].append((item, place))
        self.seeds = np.array(sorted(seeds), np.int64)
        self.places = [seeds[s] for s in self.seeds.tolist()]

    @staticmethod
    def codes(words: np.ndarray) -> np.ndarray:
        """One number for each n-gram; 0 if it holds a word that no item has."""
        parts = [words[i:len(words) - SEED + 1 + i] for i in range(SEED)]
        return (parts[0] << 42 | parts[1] << 21 | parts[2]) * (np.minimum.reduce(parts) > 0)

    def phrases_in(self, text: str | None) -> dict[int, tuple[int, int]]:
        """Short items that stand in a text as a line, sentence or clause of their own, with their first place."""
        if not self.phrases or not text:
            return {}
        words, breaks, found = [], {0: None}, {}
        for clause in _BREAK.split(text.lower()):
            words += words_of(clause)
            breaks[len(words)] = None
        for start in breaks:
            for end in (start + size for size in self.phrase_sizes):
                if end in breaks:
                    for item in self.phrases.get(tuple(words[start:end]), ()):
                        found.setdefault(item, (start, end))
        return found


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of ``item`` against each row of ``windows``, and where the best alignment ends.

    All windows advance together, a word of the item at a time. A gap costs the same for each word, so the
    best gap within a row is a running maximum.
    """
    slope = np.arange(windows.shape[1] + 1, dtype=np.int32) * -GAP
    row = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best, end = np.zeros(len(windows), np.int32), np.zeros(len(windows), np.int64)
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(windows == word, MATCH, REPLACED))
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def _search(benchmark: Benchmark, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                asked: dict[int, list[tuple[int, np.ndarray, int]]] = defaultdict(list)
                short: list[tuple[int, int, int, int]] = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("_text").to_pylist(), strict=True):
                    found = words_of(text)
                    words = np.fromiter(map(benchmark.known.get, found, repeat(0)), np.int64, len(found))
                    for item, start in _windows(benchmark, words):
                        asked[item].append((doc_id, words, start))
                    short += [(doc_id, item, *place) for item, place in benchmark.phrases_in(text).items()]
                if short:
                    docs, items, starts, ends = zip(*short, strict=True)
                    yield table_of(_HITS, doc_id=docs, item_id=items, score=[1.0] * len(short), start_word=starts, end_word=ends)
                yield from _hits(benchmark, asked, least)
    return run


def _windows(benchmark: Benchmark, words: np.ndarray) -> set[tuple[int, int]]:
    """Items whose seeds stand in a text, each with the starts of the stretches to align."""
    if len(words) < SEED or not len(benchmark.seeds):
        return set()
    codes = benchmark.codes(words)
    at = np.flatnonzero(codes)
    which = np.minimum(np.searchsorted(benchmark.seeds, codes[at]), len(benchmark.seeds) - 1)
    hit = benchmark.seeds[which] == codes[at]
    starts = set()
    for place, seed in zip(at[hit].tolist(), which[hit].tolist(), strict=True):
        for item, inside in benchmark.places[seed]:
            size = len(benchmark.words[item])
            starts.add((item, (place - inside) // size * size))
    return starts


def _hits(benchmark: Benchmark, asked: dict[int, list[tuple[int, np.ndarray, int]]], least: float) -> Iterator[pa.RecordBatch]:
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for item, places in asked.items():
        target = benchmark.words[item]
        size, spare = len(target), len(target) // 2 + 2
        enough = max(least, benchmark.least[item])
        for first in range(0, len(places), 1000):
            some = places[first:first + 1000]
            windows = np.full((len(some), 2 * size + 2 * spare), -1, np.int64)
            for row, (_, words, start) in zip(windows, some, strict=True):
                low = max(0, start - spare)
                own = words[low:start + 2 * size + spare]
                row[:len(own)] = own
            scores, ends = align(target, windows)
            for (doc_id, _, start), score, end in zip(some, (scores / (MATCH * size)).tolist(), ends.tolist(), strict=True):
                if score >= enough:
                    end += max(0, start - spare)
                    best[doc_id, benchmark.ids[item]] = max(best.get((doc_id, benchmark.ids[item]), (0.0, 0, 0)),
                                                            (score, -max(0, end - size), end))
    if best:
        keys, values = zip(*best.items(), strict=True)
        yield table_of(_HITS, doc_id=[k[0] for k in keys], item_id=[k[1] for k in keys], score=[v[0] for v in values],
                       start_word=[-v[1] for v in values], end_word=[v[2] for v in values])


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", least: float = 0.4) -> DataFrame:
    """Documents that hold test items, whole or edited.

    Rare three-word seeds lead from a document to the items it may hold. A Smith-Waterman alignment of words
    then scores the stretch around the seed: 1 for a full copy, less for each word replaced, added or left
    out. Pairs with a score of ``least`` or more are returned: ``doc_id``, ``item_id``, ``score`` and the words of the document
    (``start_word`` to ``end_word``, counted without punctuation) where the best copy lies. Items of up to eleven words
    need a higher score, since a common phrase is a large part of them; those of up to four must stand there whole.
    In scripts written without spaces each character is a word, and counts half towards an item's length.

    Items are read in blocks of ``PASS_CHARS`` characters; each block is one pass over the documents, so a
    benchmark of any size fits in memory. Items of fewer than three words also stand in ordinary text, so they are
    reported only where they make up a whole line, sentence or clause. Null texts hold nothing, and items without
    words are in no text. Rows with null ids are passed over.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                         F.col(text_col).cast("string").alias("_text"))
    schema = "doc_id long, item_id long, score double, start_word long, end_word long"
    wanted = items.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string")).dropna().distinct()
    passes, block, size = [], [], 0
    for item, text in wanted.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size > PASS_CHARS:
            passes.append(texts.mapInArrow(_search(Benchmark(block), least), schema))
            block, size = [], 0
    if block or not passes:
        passes.append(texts.mapInArrow(_search(Benchmark(block), least), schema))
    return reduce(DataFrame.union, passes)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with the item and the score."""
    return benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the rows that hold no test item, whatever their ids."""
    rows, key = with_row_key(docs)
    leaked = benchmark_passages(rows, items, key).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(leaked, key, "left_anti").select(*docs.columns)
