"""Source mixes, fill-in-the-middle texts and conversation tries against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailnet.llm import infilling, mixing, prefix_trie, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_every_text_can_be_restored(spark, odd_tables, odd_texts):
    for r in queries.infilling_documents(spark, odd_tables).collect():
        text = odd_texts[r["doc_id"]] or ""
        h = [int(hashlib.sha256(f"7:{r['doc_id']}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        form = "plain" if not text else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "spm": f"<S>{s}<P>{p}<M>{m}", "psm": f"<P>{p}<S>{s}<M>{m}"}[form]
        sizes = (None, None) if form == "plain" else (len(p), len(m))
        assert tuple(r)[1:] == (len(lines), form, *sizes, SHA(output), SHA(text)), r["doc_id"]


def test_texts_with_marks_and_unlucky_draws_stay_plain(spark):
    texts = ["a\n<P>b\nc", "a\n<S", "\n\n\n", "x\ny\nz<"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a\nb")] * 2, "doc_id long, text string")
    made = infilling.rearrange(docs).withColumn("text", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((r["doc_id"], r["text"]) for r in made if r["doc_id"] is not None) == list(enumerate(texts))
    assert [r["form"] == "plain" for r in sorted(made[:4], key=lambda r: r["doc_id"])] == [True, False, False, False]
    assert made[4] == made[5] and made[4]["text"] == "a\nb"
    assert {r["form"] for r in infilling.rearrange(docs, percent=0).collect()} == {"plain"}


def dealt(claims: dict, seats: int) -> dict:
    won = dict.fromkeys(claims, 0)
    for _ in range(seats):
        won[min(won, key=lambda p: (-claims[p] / (2 * won[p] + 1), p))] += 1
    return won


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(2)
    groups = {g: ({p: rng.choice([1, 3, 10, 500]) * rng.randint(1, 9) for p in range(rng.randint(1, 30))}, rng.choice([0, 1, 7, 60, 900])) for g in range(40)}
    rows = [(g, p, c, seats) for g, (claims, seats) in groups.items() for p, c in claims.items()]
    got = defaultdict(dict)
    for r in mixing.apportion(spark.createDataFrame(rows, "group long, party long, claim long, seats long")).collect():
        got[r["group"]][r["party"]] = r["won"]
    assert got == {g: dealt(*x) for g, x in groups.items()}


def test_sources_come_near_their_targets(spark, odd_texts):
    rows = [(i % 97 or None, t, f"s{min(i, 50) // 10}" if i % 9 else None, "clash") for i, t in odd_texts.items()] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    weights = {"s0": 1, "s1": 0, "s2": 900, "s4": 2, "s5": 3, None: 1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight long")
    got = mixing.mix_documents(docs, table, keep=("source", "text")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_documents(docs.repartition(7), table, keep=("source", "text")).collect()))
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        words = len(WORD.findall(r["text"] or ""))
        assert r["size"] == words and 0 <= r["taken"] <= 3 * words
        size[r["source"]] += words
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    full: set = set()
    while True:
        rest, open_weight = sum(size.values()) - sum(3 * size[s] for s in full), sum(w for s, w in weights.items() if s not in full)
        want = {s: 3 * size[s] if s in full else weights.get(s, 0) * rest / open_weight for s in size}
        if not (above := {s for s in size if want[s] > 3 * size[s]}):
            break
        full |= above
    assert "s2" in full and target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)
    mixed = mixing.mix_documents(docs, table, keep=("text",))
    assert sum(len(WORD.findall(r["text"])) for r in mixing.mixed_texts(mixed).collect()) == sum(taken.values())


def test_mixes_of_nothing(spark, no_docs):
    none = spark.createDataFrame([], "source string, weight long")
    assert mixing.mix_documents(no_docs, none).collect() == []
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None), (3, "word", "b")], "doc_id long, text string, source string")
    assert [r["taken"] for r in mixing.mix_documents(docs, none).collect()] == [0, 0, 0]


@pytest.mark.parametrize("shape", ["random", "chain", "star", "brush"])
def test_centroids_give_subtree_sums(shape):
    rng, n = random.Random(4), 700
    pick = {"random": lambda v: rng.randrange(-1, v), "chain": lambda v: v - 1, "star": lambda v: min(v, 1) - 1, "brush": lambda v: v - 1 - v % 2}[shape]
    parent = np.array([pick(v) for v in range(n)])
    values = np.array([[rng.randrange(99), 1] for _ in range(n)])
    want = values.copy()
    for v in range(n - 1, -1, -1):
        if parent[v] >= 0:
            want[parent[v]] += want[v]
    assert (prefix_trie.subtree_sums(parent, values) == want).all()


def test_trie_of_conversations(spark, monkeypatch):
    # The chats are made up for this test.
    monkeypatch.setattr(prefix_trie, "BAND", 3)
    rng = random.Random(9)
    chats = {c: [(rng.choice(["user", None]), rng.choice(["hi", "yes", "no", None])) for _ in range(rng.randint(0, 5))] for c in range(150)}
    chats |= {c: [("user", "same")] * 40 for c in range(150, 220)} | {300: [("user", str(k)) for k in range(400)]}
    rows = [(c, k or None, *turn, "x") for c, chat in chats.items() for k, turn in enumerate(chat)] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long"))

    members, children = defaultdict(list), defaultdict(set)
    for c, chat in chats.items():
        path = tuple((role or "", text or "") for role, text in chat)
        for k in range(len(path) + 1):
            members[path[:k]].append(c)
            if k:
                children[path[: k - 1]].add(path[:k])
    leaves, saved, want = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(chats[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        want[members[node][0], len(node)] = (parent, len(members[node]), len(children[node]), leaves[node], saved[node], SHA(ends))
    found = trie.nodes.join(prefix_trie.id_digests(trie.ends), ["k1", "k2"], "left")
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
    assert {(r["conv_id"], r["depth"]): (*(r[c] for c in columns), r["ends_sha256"] or SHA("")) for r in found.collect()} == want


def test_trie_of_nothing(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.collect() == [] and prefix_trie.id_digests(trie.ends).collect() == []
