"""Page text, conversation tries and vector codes against direct computation."""

import hashlib
import math
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from domainsift.llm import page_text, prefix_trie, vector_codes
from domainsift.llm.page_lines import page_lines
from domainsift.llm.page_text import aligned, extract_text
from domainsift.llm.vector_codes import compress_vectors


def longest_common(a, b):
    @lru_cache(None)
    def length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return 1 + length(i + 1, j + 1) if a[i] == b[j] else max(length(i + 1, j), length(i, j + 1))

    return length(0, 0)


@pytest.mark.parametrize("memory", [1 << 24, 1])
def test_alignment_is_a_longest_common_subsequence(monkeypatch, memory):
    monkeypatch.setattr(page_text, "ALIGNMENT_BYTES", memory)
    draw = random.Random(5)
    for _ in range(300):
        a, b = ([draw.choice("abcde") for _ in range(draw.randrange(14))] for _ in range(2))
        at = aligned(a, b)
        rest = iter(b)
        assert at == sorted(set(at)) and all(a[i] in rest for i in at)
        assert len(at) == longest_common(tuple(a), tuple(b))


def test_lines_of_careless_markup():
    # A made-up page with open paragraphs, tags in strings and nested menus.
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var x="</p><p>no";</script>
    <body class="has-sidebar"><div id=siteHeader>Site</div><div class="cookie-bar">We use</div><p>Before
    <article class="post"><header><h1>A &amp; B&nbsp;</h1></header><p title="a > b">one<br>two <b>bold<p>three &lt;p&gt; &amp;amp;
    <aside>side</aside><ul><li>x<li>y</ul><form>mail <input></form><div class="post-comments"><article>me too</article></div>
    <!-- <p>gone --></article><footer>&copy;</footer><p>After"""
    lines, kinds = page_lines(html)
    kept = [x for x, k in zip(lines, kinds, strict=True) if k == 1]
    assert kept == ["A & B", "one two bold", "three <p> &amp;", "x", "y"]
    assert [x for x, k in zip(lines, kinds, strict=True) if k == 2] == ["Before", "After"]


def test_shared_lines_go_on_unmarked_pages(spark):
    frame = "<div>Our site</div><div>{}</div><div>All rights</div>"
    rows = [(i, f"http://{host}/news/{i:03}?x={i % 3}", frame.format(f"story {host} {i}")) for i, host in enumerate(["a.test", "b.test"] * 30)]
    rows += [(100, "http://c.test/", frame.format("alone")), (101, None, frame.format("nowhere")), (102, "http://a.test/x", None), (103, "no url", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit(1)).repartition(7)
    found = {r.page_id: r for r in extract_text(pages).collect()}
    assert len(found) == len(rows)
    for page_id, url, html in rows:
        text = found[page_id].text
        assert found[page_id].url == url and found[page_id].n_chars == len(text)
        if page_id < 60:
            assert text == f"story {url[7:13]} {page_id}"
    assert found[100].text == "Our site\nalone\nAll rights" and found[102].text == found[103].text == ""


def test_copies_of_an_article_stay(spark):
    page = "<nav>Home</nav><article><p>Same words.</p></article><div>Frame</div>"
    pages = spark.createDataFrame([(i, f"http://a.test/{i}", page) for i in range(20)] * 2, "page_id long, url string, html string")
    assert [r.text for r in extract_text(pages).collect()] == ["Same words.\nFrame"] * 40  # no page to tell the frame by
    assert extract_text(pages.limit(0)).count() == 0


def trie_by_hand(conversations):
    """Nodes of {id: [(role, text), ...]} as in prefix_trie."""
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children.get(node, ()):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves or 1, saved

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children.get(node, ())), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [1, 7, 250_000])
def test_trie_of_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    draw = random.Random(block)
    turns = [("user", "hi"), ("assistant", "hällo"), ("user", ""), (None, "hi"), ("user", None)]
    # Made-up chats: many copies, many shared beginnings, one long one.
    chats = {i: [draw.choice(turns[: 2 + i % 4]) for _ in range(draw.choice([1, 2, 2, 3, 4, 6]))] for i in range(150)}
    chats |= {i: [turns[0]] * 3 for i in range(200, 230)} | {300: [draw.choice(turns) for _ in range(60)]}
    rows = [(c, t if t else None, *turn) for c, chat in chats.items() for t, turn in enumerate(chat)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("sequence", F.lit("x"))
    sequences = prefix_trie.conversation_sequences(table.repartition(9)).unionByName(spark.createDataFrame([(400, None)], "conv_id long, sequence binary"))
    found = [tuple(r) for r in prefix_trie.prefix_trie(sequences).collect()]
    expected = trie_by_hand({c: [(r or "", t or "") for r, t in chat] for c, chat in chats.items()} | {400: []})
    assert len(found) == len(expected) and set(found) == expected


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.conversation_sequences(empty)).count() == 0


def codes_by_hand(rows, positions=8, entries=16, rounds=6):
    whole = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(whole.values()))) // positions
    first, out, books = sorted(whole)[:entries], {i: ["", 0] for i in whole}, []
    for p in range(positions):
        part = {i: np.array(v[p * width : (p + 1) * width]) for i, v in whole.items()}
        book = [part[i] for i in first]

        def nearest(x, book=book):
            distances = [int(((x - e) ** 2).sum()) for e in book]
            return distances.index(min(distances)), min(distances)

        for _ in range(rounds):
            members = [[] for _ in book]
            for x in part.values():
                members[nearest(x)[0]].append(x)
            book[:] = [sum(m) // len(m) if m else e for m, e in zip(members, book, strict=True)]
        for i, x in part.items():
            index, distance = nearest(x)
            out[i] = [out[i][0] + f"{index:02x}", out[i][1] + distance]
        books += [str(n) for e in book for n in e.tolist()]
    return out, hashlib.sha256(",".join(books).encode()).hexdigest()


@pytest.mark.parametrize("number", [5, 400])
def test_vector_codes(spark, number):
    draw = np.random.default_rng(number)
    centres = draw.normal(size=(6, 16))
    vectors = (centres[draw.integers(6, size=number)] + draw.normal(size=(number, 16)) / 5).astype(np.float32)
    vectors[number // 2 :: 7] = vectors[0]
    rows = [(i * 3, v.tolist(), None if i % 5 == 0 else i % 4) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [math.nan] * 16, 1), (-3, [math.inf] + [0.0] * 15, 1), (-4, [None] + [0.0] * 15, 1), (-5, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit(0))
    found = {r.vec_id: r for r in compress_vectors(table.repartition(6)).collect()}
    expected, digest = codes_by_hand(rows)
    assert {i: [r.code, r.error] for i, r in found.items()} == expected
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + expected[i][1]
    assert all(found[i].label_error == by_label[label] and found[i].codebooks_sha256 == digest for i, _, label in rows)


def test_vectors_of_nothing(spark):
    assert compress_vectors(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")).count() == 0
    assert vector_codes.SALTS > 1
