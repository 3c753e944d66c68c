"""Operators on texts. All texts here are made up for the tests."""

import collections
import math
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, languages, near_duplicates, packing, quality, shards
from eventide.llm.components import connected_components
from eventide.llm.tokens import TextEncoder, read_tokenizer

DOCS = "doc_id long, text string, lang string, source string, _id string, found int"
ODD = [None, "", "  \n", "123 !?", "word", "Ünï çödé ß", "a b", "x " * 30_000]


def docs_of(spark, texts, langs=None):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "s", "own", 7) for i, t in enumerate(texts)], DOCS)


def prose(seed, words, vocabulary):
    pick = random.Random(seed)
    return " ".join(pick.choice(vocabulary) for _ in range(words))


def brute_force_groups(texts, width, percent):
    sets, group = [], list(range(len(texts)))
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_near_duplicates_match_brute_force(spark):
    pick, texts = random.Random(3), list(ODD)
    for family in range(12):
        words = [f"w{pick.randrange(400)}" for _ in range(60)]
        for _ in range(6):
            copy = list(words)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(copy) if family % 2 else "  ".join(copy).upper())
    texts += ["a b", "A  B", "same text again"] + ["same text again"] * 3
    for width, percent in ((3, 85), (5, 80)):
        found = near_duplicates.near_duplicates(docs_of(spark, texts), width=width, percent=percent).orderBy("doc_id").collect()
        expected = brute_force_groups(texts, width, percent)
        assert [(r.n_shingles, r.component_id) for r in found] == expected
        assert [r.kept for r in found] == [g == i for i, (_, g) in enumerate(expected)]


def test_large_nodes_are_branched_and_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", 8)
    shared = " ".join(f"common{i}" for i in range(40))
    texts = [f"{shared} " + " ".join(f"own{i // 2}x{j}" for j in range(40)) for i in range(60)]
    texts += [" ".join(f"base{j}" for j in range(100)) + f" end{i}" for i in range(40)]
    found = near_duplicates.near_duplicates(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [i - i % 2 for i in range(60)] + [60] * 40


def test_a_column_named_like_the_row_key_is_kept(spark):
    docs = docs_of(spark, ["one two three four five six"] * 2 + ["seven"]).selectExpr("*", "concat('own', doc_id) AS _Row_key")
    wanted = spark.createDataFrame([(0, "Seven")], "item_id long, text string")
    assert sorted(r._Row_key for r in near_duplicates.without_duplicates(docs).collect()) == ["own0", "own2"]
    assert sorted(r._Row_key for r in decontamination.without_benchmark(docs, wanted).collect()) == ["own0", "own1"]


def with_passage(pairs, shared=180, own=12):
    """Documents that share a long passage; each two of them share some more words."""
    passage = " ".join(f"common{i}" for i in range(shared))
    return [f"{passage} " + " ".join([*(f"pair{i // 2}x{j}" for j in range(8)), *(f"own{i}x{j}" for j in range(own))])
            for i in range(2 * pairs)]


def test_pairs_among_documents_that_share_a_long_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", 8)
    monkeypatch.setattr(near_duplicates, "FEW", 4)
    found = near_duplicates.near_duplicates(docs_of(spark, with_passage(100)), width=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [i - i % 2 for i in range(200)]


def test_work_on_a_shared_passage_grows_with_the_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW", 4)
    monkeypatch.setattr(near_duplicates, "LEAF", 8)

    def leaves(pairs):
        texts = docs_of(spark, with_passage(pairs)).selectExpr("doc_id AS _id", "cast(text AS binary) AS _text")
        return near_duplicates._by_rare_shingles(texts, 3, 85).count()
    assert 0 < leaves(200) <= 2.2 * leaves(100)


def test_rarest_shingles_of_similar_sets_meet():
    import numpy as np
    pick = np.random.default_rng(6)
    counts = pick.integers(0, 5, near_duplicates.COUNTERS)
    for percent in (80, 85):
        met = 0
        for _ in range(600):
            base = pick.integers(0, 2**63, pick.integers(1, 60)).astype(np.uint64)
            sets = [np.unique(np.concatenate([base[pick.random(len(base)) < 0.97], pick.integers(0, 2**63, pick.integers(0, 4)).astype(np.uint64)]))
                    for _ in range(2)]
            small, large = sorted(sets, key=len)
            shared = len(np.intersect1d(small, large))
            if shared and 100 * shared >= percent * len(np.union1d(small, large)):
                rare, first = near_duplicates.rarest(small, counts, percent)
                assert np.isin(rare[:first], near_duplicates.rarest(large, counts, percent)[0]).any()
                met += 1
        assert met > 100


def test_sets_of_a_text_in_many_clusters_come_in_bounded_batches(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(near_duplicates, "BATCH_BYTES", 100_000)
    text = " ".join(f"w{i}" for i in range(5000)).encode()
    rows = pa.record_batch({"_id": [7], "_text": pa.array([text], pa.binary()), "_in": [list(range(300))]})
    batches = list(near_duplicates._sets(3)([rows]))
    assert sum(b.num_rows for b in batches) == 300 and max(b.nbytes for b in batches) < 200_000


def test_without_duplicates_keeps_all_columns(spark):
    kept = near_duplicates.without_duplicates(docs_of(spark, ["one two three four five six"] * 3 + [None, None]))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]


def test_stages_keep_one_row_of_each_group_whatever_the_ids(spark):
    one, two, three = (prose(i, 30, [f"term{j}" for j in range(200)]) for i in range(3))
    rows = [(1, one), (1, one), (5, two), (5, one), (None, three), (None, three), (None, two), (7, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.without_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (5, two), (None, three), (7, None), (None, None)], key=str)
    clean = decontamination.without_benchmark(docs, spark.createDataFrame([(0, one), (1, three)], "item_id long, text string"))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(5, two), (None, two), (7, None), (None, None)], key=str)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(9, i) for i in range(10, 40)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 9 for i in range(9, 40)}, 5: 5}


ENGLISH = "the of and to in is that for it was with his they at be this from have".split()
GERMAN = "der die und das nicht von sie ist des sich mit dem dass ein auch auf werden".split()


def test_languages_and_mixtures(spark):
    langs = ["en", "de"] * 20
    texts = [prose(i, 80, ENGLISH if lang == "en" else GERMAN) for i, lang in enumerate(langs)]
    model = languages.learn_languages(docs_of(spark, texts, langs))
    assert model[0] == ["de", "en"]
    tests = [prose(99, 50, ENGLISH), prose(98, 50, GERMAN), prose(97, 150, ENGLISH) + " " + prose(96, 50, GERMAN), "zqxj kkvw qqzz xxjq", *ODD]
    found = [r.found for r in languages.detect_languages(docs_of(spark, tests), model).orderBy("doc_id").collect()]
    assert [f.languages for f in found[:3]] == [["en"], ["de"], ["en", "de"]]
    assert found[2].shares[0] == pytest.approx(0.75, abs=0.06)
    assert found[0].fit > 0 > found[3].fit
    assert [f.languages for f in found[4:8]] == [[]] * 4 and all(0 <= f.score <= 1 for f in found)
    kept = languages.written_in_known_language(docs_of(spark, texts + ["zqxj kkvw qqzz xxjq", None], langs + [None, None]))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_languages_without_anything_to_learn(spark):
    docs = docs_of(spark, ["some text", None, "12"])
    assert [r.doc_id for r in languages.written_in_known_language(docs).collect()] == [0]
    assert languages.written_in_known_language(docs.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    good = [prose(i, 60, ENGLISH) for i in range(120)]
    bad = [" ".join(f"{w}$$$" for w in t.split()) if i % 2 else " ".join(w for w in t.split()[:5] for _ in range(12))
           for i, t in enumerate(good)]
    docs = docs_of(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    weights = quality.learn_quality(docs, labels.where("doc_id % 3 != 0"))
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, weights).collect()}
    assert all((scores[i] >= 0.3) == (i < 120) for i in range(0, 240, 3))
    odd = quality.score_quality(docs_of(spark, ODD), weights).collect()
    assert len(odd) == len(ODD) and all(0 <= r.quality_score <= 1 for r in odd)
    assert not quality.learn_quality(docs, labels.limit(0)).any()


def test_decontamination_finds_edited_copies(spark):
    vocabulary = [f"term{i}" for i in range(300)] + ENGLISH
    items = [prose(i, 30, vocabulary) for i in range(30)]
    edited = items[3].split()
    for place in (4, 11, 17, 25):
        edited[place] = "changed"
    del edited[20]
    texts = [prose(50, 200, vocabulary) + " " + items[2].upper().replace(" ", ", ") + ". " + prose(51, 90, vocabulary),
             " ".join(edited), prose(52, 400, vocabulary), *ODD]
    wanted = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*items, None, "word", ""])], "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_passages(docs_of(spark, texts), wanted).collect()}
    alone = {(len(texts) - len(ODD) + i, 31) for i, t in enumerate(ODD) if t and t.lower().strip() == "word"}
    assert set(found) == {(0, 2), (1, 3)} | alone
    assert found[0, 2].score == 1 and (found[0, 2].start_word, found[0, 2].end_word) == (200, 230)
    assert 0.6 < found[1, 3].score < 1
    assert decontamination.benchmark_passages(docs_of(spark, texts), wanted.limit(0)).count() == 0
    assert decontamination.without_benchmark(docs_of(spark, texts), wanted).count() == len(texts) - 2 - len(alone)


def test_short_items_need_more_than_a_shared_phrase(spark):
    wanted = spark.createDataFrame([(0, "Oslo is the capital city of Norway"), (1, "Who wrote Peer Gynt?")], "item_id long, text string")
    texts = ["We walked through the capital city at night.", "They say that Oslo is the capital city of Norway, and it is.",
             "Oslo was the capital city of Norway", "Nobody knows who wrote Peer a letter.", "Quiz: who wrote Peer Gynt?"]
    found = decontamination.benchmark_passages(docs_of(spark, texts), wanted).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 0), (4, 1)]


def test_items_of_one_or_two_words_count_where_they_stand_alone(spark):
    wanted = spark.createDataFrame([(0, "Define osmosis."), (1, "火车站"), (2, "Oslo"), (3, "...")], "item_id long, text string")
    texts = ["Quiz 3\nDefine osmosis. Then rest.", "They define osmosis in chapter two.", "我们到火车站时天已经黑了。", "题目：火车站。", "We saw Oslo.",
             "Q: capital of Norway?\nA: OSLO", None, "... "]
    found = decontamination.benchmark_passages(docs_of(spark, texts), wanted).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.end_word) for r in found) == [(0, 0, 2, 4), (3, 1, 2, 5), (5, 2, 5, 6)]


def test_items_in_scripts_without_spaces(spark):
    items = ["如果一列火车每小时行驶八十公里，三小时能走多远？", "ถ้ารถไฟวิ่งแปดสิบกิโลเมตรต่อชั่วโมง สามชั่วโมงจะไปได้ไกลเท่าไร", "火车站"]
    wanted = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"昨天的练习题：{items[0]}请写出答案。", "我们昨天坐火车去了北京，路上花了三小时，到火车站时天已经黑了。", f"แบบฝึกหัด{items[1]}ตอบ",
             "เมื่อวานเราเดินทางไปเชียงใหม่และกินข้าวกับเพื่อน", items[0].replace("八十", "九十")]
    found = decontamination.benchmark_passages(docs_of(spark, texts), wanted).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1), (4, 0)]


def plain_alignment(a, b):
    """The textbook recurrence, cell by cell."""
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(max(0, row[j] + (2 if x == y else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def test_alignment_matches_the_recurrence():
    import numpy as np
    pick = np.random.default_rng(5)
    item, windows = pick.integers(1, 5, 20), pick.integers(0, 5, (50, 45))
    scores, _ = decontamination.align(item, windows)
    assert scores.tolist() == [plain_alignment(item, w) for w in windows]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD, "It's <|endoftext|> ok, isn't it?", *(prose(i, 5 + 37 * i, ENGLISH) for i in range(60))]
    rows = packing.pack_documents(docs_of(spark, texts), read_tokenizer(path), 1, capacity=512).collect()
    pieces = collections.defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.start] = r
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        while at < len(ids):
            own = ids[at:at + 512]
            r = pieces[i].pop(at)
            assert (r.length, r.piece) == (len(own), at // 512)
            assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))
            at += 512
        assert not pieces[i]
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    assert len(bins) <= 1.02 * math.ceil(sum(r.length for r in rows) / 512) + 1


def test_number_signs_are_no_letters():
    import numpy as np
    import pyarrow as pa
    texts = pa.record_batch({"_text": pa.array([t.encode() for t in ("½ ² 12", "Ⅷ ①", "_ 7!", "½ ñ", "the word")], pa.binary())})
    found = pa.Table.from_batches(languages._detect(["en"], np.full((languages.SLOTS, 1), 1e-6))([texts]))
    assert found.column("languages").to_pylist() == [[], [], [], ["en"], ["en"]]


def test_encoder_equals_the_tokenizer():
    import pyarrow as pa
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder, pick = Tokenizer.from_file(path), TextEncoder(read_tokenizer(path), 1), random.Random(4)
    texts = [*ODD, "don't, we'll. a<|endoftext|>, ½. İ!"]
    texts += ["".join(pick.choice("ab'st .,!é…½1İ\u0301\u0338<|中 \t") for _ in range(30)) for _ in range(500)]
    for some in (texts, texts[::-1]):
        ids, starts = encoder.encode(pa.array([None if t is None else t.encode() for t in some], pa.binary()))
        for text, a, b in zip(some, starts, starts[1:]):
            assert ids[a:b].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_best_fit_closes_the_fullest_bin():
    places, offsets = packing.best_fit([6, 5, 4, 7, 3, 5], 10, open_bins=2)
    assert places == [0, 1, 0, 2, 2, 1] and offsets == [0, 0, 6, 0, 7, 5]
    assert packing.best_fit([6, 7, 8, 2, 4], 10, open_bins=2)[0] == [0, 1, 2, 2, 0]


def test_bounded_open_bins_waste_little():
    pick = random.Random(8)
    for pieces in ([2100, 1900] * 5000, [min(4096, int(pick.expovariate(1 / 1500)) + 1) for _ in range(20_000)]):
        pick.shuffle(pieces)
        bounded, unlimited = (1 + max(packing.best_fit(pieces, 4096, bins)[0]) for bins in (packing.OPEN_BINS, len(pieces)))
        assert bounded <= 1.015 * unlimited


def test_shards_are_contiguous_and_balanced(spark):
    texts = ["x" * (i * 37 % 900) for i in range(3000)] + [None, "", "é"]
    docs = docs_of(spark, texts).withColumn("size", F.lit("own"))
    placed = shards.balanced_shards(docs, F.octet_length("text") + 16, [F.col("doc_id")], 7)
    rows = placed.orderBy("doc_id").collect()
    assert len(rows) == len(texts) and [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = collections.Counter()
    for r in rows:
        assert r.size == (len(texts[r.doc_id].encode()) + 16 if texts[r.doc_id] is not None else 0)
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < 2 * 916 and len(sizes) == 7
    for shard in range(7):
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
