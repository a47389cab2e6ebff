"""Corpus operators against direct computation over small made-up corpora."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from domainsift.llm import cotraining, decontaminate, language, packing, passages, quality_rules, sharding, simhash, suffixes
from domainsift.llm.queries import tokenizer_path
from domainsift.llm.token_totals import TokenTotals, signed_changes
from domainsift.operators.graph import components

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Random words with shared passages, exact and near copies, periodic text and odd white space."""
    draw = random.Random(3)
    words = ["le", "la", "été", "the", "of", "and", "x\x1cy", "naïve", *(f"w{i}" for i in range(60))]
    passage = [draw.choice(words) for _ in range(90)]
    texts = []
    for i in range(60):
        text = [draw.choice(words) for _ in range(draw.randrange(1, 120))]
        if i % 3 == 0:
            start = draw.randrange(40)
            text[len(text) // 2 : len(text) // 2] = passage[start : start + draw.randrange(30, 50)]
        texts.append(draw.choice([" ", "\n", " \t"]).join(text))
    texts += [texts[3], texts[6], texts[6] + " end", "ab " * 150, None, "", " "]
    rows = list(enumerate(texts))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def removed(texts, window, earlier):
    """For each sequence, the positions that lie in a repeated window."""
    places = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    seen, out = set(), []
    for text in texts:
        gone = set()
        for i in range(len(text) - window + 1):
            key = tuple(text[i : i + window])
            if key in seen if earlier else places[key] > 1:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append(gone)
    return out


@pytest.mark.parametrize("window", [3, 12, 35])
def test_repeated_passages(corpus, window):
    rows, docs = corpus
    texts = [(t or "").encode().split() for _, t in rows]
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs, window).collect()}
    for (key, text), words, gone in zip(rows, texts, removed(texts, window, earlier=False), strict=True):
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (found[key].text or "", found[key].n_words, found[key].n_removed) == (kept, len(words), len(gone))
        assert (found[key].text is None) == (text is None)


@pytest.mark.parametrize("bucket_stretches", [1, 20_000])
def test_earlier_strings(corpus, bucket_stretches):
    rows, docs = corpus
    texts = [(t or "").encode() for _, t in rows]
    spans = suffixes.earlier_strings(suffixes.with_part(docs), 100, bucket_stretches).collect()
    found = {r.doc_id: {i for s in r.spans for i in range(s.start, s.end)} for r in spans}
    assert found == {k: g for (k, _), g in zip(rows, removed(texts, 100, earlier=True), strict=True) if g}


def test_near_duplicates(corpus):
    rows, docs = corpus
    prints = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id for r in found if r.kept} == set(group.values())


def test_links_connect_crowded_cells():
    draw = np.random.default_rng(1)
    near = np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, 200).astype(np.uint64))
    prints = np.unique(np.append(near, draw.integers(0, 1 << 63, 100).astype(np.uint64)))
    a, b = simhash._cell_links(np.zeros(len(prints), np.int64), prints, 4)
    assert set(np.append(a, b)) == set(near) and len(a) == len(set(near)) - 1


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, components(edges).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_packing_is_whole_and_tight(corpus):
    rows, docs = corpus
    tokenizer, capacity = Tokenizer.from_file(tokenizer_path()), 64
    found = packing.pack_pieces(packing.token_pieces(docs, tokenizer_path(), capacity), capacity).collect()
    for key, text in rows:
        pieces = sorted((r for r in found if r.doc_id == key), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(ids, "<u4").tobytes()
        assert all(p.length == capacity for p in pieces[:-1])
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= 1.05 * sum(sequences.values()) / capacity + 1


def test_shards_hold_whole_groups_of_even_size(corpus):
    rows, docs = corpus
    found, texts = sharding.assign_shards(docs, 4).collect(), dict(rows)
    sizes, groups = Counter(), {}
    for r in found:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        sizes[r.shard] += r.size
        assert groups.setdefault(text, r.shard) == r.shard
    assert len(sizes) == 4 and max(sizes.values()) <= 1.05 * min(sizes.values())
    for shard in sizes:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_groups_are_placed_by_their_own_size():
    def items(counts, bins):
        """The plan spelt out: (size, bin) of every group."""
        plan, found = sharding.place_groups(counts, bins).tolist(), []
        for size, n in counts.items():
            starts = [(first, shard) for s, first, shard in plan if s == size] + [(n, None)]
            assert starts[0][0] == 0 and starts == sorted(starts, key=lambda s: s[0])
            found += [(size, shard) for (a, shard), (b, _) in zip(starts, starts[1:], strict=False) for _ in range(a, b)]
        return found

    assert Counter(shard for _, shard in items({90: 1, 5: 4}, 3)) == {0: 1, 1: 2, 2: 2}
    assert items({}, 3) == [] and items({7: 1}, 3) == [(7, 0)]
    draw = random.Random(5)
    for bins in (1, 2, 7, 40):
        counts = {draw.randrange(1, 10_000): draw.randrange(1, 60) for _ in range(300)}
        placed, load = items(counts, bins), Counter()
        for size, shard in placed:
            load[shard] += size
        assert Counter(size for size, _ in placed) == counts and len(load) == bins
        assert max(load.values()) - min(load.values()) <= 0.002 * max(load.values())

    # One by one, each group enters the fullest shard with room for it.
    capacity, room, counts = 100, [100] * 4, {41: 3, 30: 4, 12: 5, 3: 9}
    plan = sharding.best_fit(sorted(counts.items(), reverse=True), 4, capacity)
    spelt = {(size, first): shard for size, first, shard in plan}
    for size in sorted(counts, reverse=True):
        for rank in range(counts[size]):
            shard = spelt.get((size, rank), shard)
            assert room[shard] == min(r for r in room if r >= size)
            room[shard] -= size


def test_reordered_benchmark_passages_are_found(spark):
    item = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j10 k11 l12"
    texts = {1: "x " + item + " y", 2: "Q g7 h8, I9 j10 k11 l12. z a1 b2 c3 d4 e5 f6", 3: "a1 b2 c3 d4 e5 x y z", 4: item[:20]}
    docs, benchmark = spark.createDataFrame(list(texts.items()), SCHEMA), spark.createDataFrame([(9, item)], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.tiled_words) for r in found} == {(1, 9, 12), (2, 9, 12)}


def test_languages_of_unseen_texts(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    model = language.train_language_model(docs.filter("doc_id % 2 = 0"))
    unseen = language.identify_language(docs.filter("doc_id % 2 = 1"), model)
    assert unseen.filter("lang = lang_pred").count() >= 0.98 * unseen.count()


def test_trusted_words_raise_the_ratio():
    class Counts:
        def toPandas(self):
            import pandas as pd

            return pd.DataFrame({"bucket": [0, 1], "raw": [10_000_000] * 2, "trusted": [5_000_000, 0]})

    ratios = quality_rules.log_ratios(Counts())
    assert ratios[0] > 0 > ratios[1]


def test_junk_is_dropped_from_a_small_corpus(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    unseen = labels.filter("quality = 1 and toxic = 0 and doc_id % 2 = 1")
    judged = quality_rules.quality_rules(docs, labels.join(unseen, "doc_id", "left_anti")).filter("not base_failed")
    junk, sound = (judged.join(part, "doc_id", "left_semi") for part in (labels.filter("quality = 0"), unseen))
    assert junk.filter("not kept").count() >= 0.9 * junk.count() > 0
    assert sound.filter("kept").count() >= 0.95 * sound.count() > 0


def test_unseen_toxic_documents_are_not_good(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = "crc32(string(doc_id)) % 3 = 0"
    model = cotraining.train_quality_model(docs, labels.filter(f"not ({unseen})"))
    found = cotraining.score_quality(docs.filter(unseen), model).join(labels.filter("quality = 1"), "doc_id")
    kept = {r["toxic"]: r["share"] for r in found.groupBy("toxic").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] < 0.4 and kept[0] > 0.98


def test_token_totals_follow_changes_once(spark, tmp_path):
    def counted(*rows):
        return spark.createDataFrame(list(rows), "doc_id long, source string, lang string, tokenizer string, tokens long")

    totals = TokenTotals(spark, str(tmp_path))
    assert totals.totals().count() == 0
    old = counted((1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (3, "b", "en", "v1", 7))
    new = counted((1, "a", "en", "v1", 12), (2, "a", None, "v1", 5), (4, "a", "en", "v2", 1))
    assert totals.commit("day-1", signed_changes(None, old))
    assert not totals.commit("day-1", signed_changes(None, old))
    assert totals.commit("day-2", signed_changes(old, new))
    found = {tuple(r) for r in totals.totals().collect()}
    assert found == {("a", "en", "v1", 1, 12), ("a", None, "v1", 1, 5), ("a", "en", "v2", 1, 1)}


def test_every_trusted_label_counts(spark):
    """However many documents are labelled good, all of them are the trusted text."""
    docs = spark.range(120_000).selectExpr("id as doc_id", "'a' as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality", "0 as toxic")
    assert quality_rules.mark_trusted(docs, labels).filter("trusted").count() == 60_000


def test_few_other_texts_move_to_meet_their_labels(spark):
    docs = spark.range(50_000).selectExpr("id as doc_id", "'a' as text")
    listed = spark.range(0, 50_000, 10).selectExpr("int(id) as doc_id")
    found = [r.doc_id for r in quality_rules.may_be_listed(docs, listed).select("doc_id").collect()]
    assert len(found) == len(set(found)) < 10_000 and set(range(0, 50_000, 10)) <= set(found)
    assert quality_rules.may_be_listed(docs, listed.limit(0)).count() == 0
