"""Text operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from mailnet.llm import decontamination, language_model, line_dedup, measures, passages, quality, queries, secrets, similarity


def words(text: str | None, lower: bool = False) -> list[bytes]:
    found = (text or "").encode().split()  # bytes split at ASCII white space only
    return [bytes(b + 32 if 65 <= b <= 90 else b for b in w) for w in found] if lower else found


def test_passages_that_start_earlier_are_removed(odd_docs, odd_texts):
    seen, want = set(), {}
    for i, text in sorted(odd_texts.items()):
        found = words(text)
        left = [True] * len(found)
        for s in range(len(found) - 19):
            window = tuple(found[s : s + 20])
            if window in seen:
                left[s : s + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(found), left.count(False), b" ".join(w for w, k in zip(found, left) if k).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in passages.repeated_words(odd_docs).collect()}
    assert got == want


def test_phrases_repeated_back_to_back_are_removed(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [(n, " ".join([f"{letters[n - 1]}{c}" for c in letters[:n]] * (60 // n + 1))) for n in range(1, 21)]
    for r in passages.repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        # Every window from the second turn of the phrase on has an earlier copy.
        assert r["n_words"] - r["n_removed"] == r["doc_id"], r["doc_id"]


def test_common_anchors_are_split_without_loss(odd_docs, monkeypatch):
    want = {tuple(r) for r in passages.repeated_words(odd_docs).collect()}
    monkeypatch.setattr(passages, "COMMON_ANCHOR", 3)
    assert {tuple(r) for r in passages.repeated_words(odd_docs).collect()} == want


@pytest.mark.parametrize("tile, hubs", [(similarity.TILE_NGRAMS, similarity.HUBS), (400, 4), (400, 0)])
def test_similar_documents_share_a_component(odd_docs, odd_texts, monkeypatch, tile, hubs):
    monkeypatch.setattr(similarity, "TILE_NGRAMS", tile)
    monkeypatch.setattr(similarity, "HUBS", hubs)
    sets = {}
    for i, text in odd_texts.items():
        w = words(text, lower=True)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(odd_docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_measures_count_symbols_lines_and_repeats(odd_docs, odd_texts):
    got = {r["doc_id"]: r for r in measures.measure_texts(odd_docs).collect()}
    for i, text in odd_texts.items():
        w, lines = words(text), [x for x in (text or "").encode().split(b"\n") if x.split()]
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + d for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for d in range(5)}
        want = (len(w), len(b"".join(w).decode()), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), len(set(w)))
        assert tuple(got[i][c] for c in measures.COUNTS[:6]) == want, i


def test_boilerplate_is_removed_and_copies_are_kept(spark):
    notice = "accept all cookies of this made up site now or leave it"
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, f"{body(i)}\n{notice}", "h") for i in range(30)] + [(i, f"{body(0)}\nline shared by copies only", "h") for i in range(30, 60)]
    rows += [(60, "\n".join([notice] * 9), "h"), (61, f"{body(61)}\n{notice}", "other host")]
    got = {r["doc_id"]: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20).collect()}
    assert all(got[i]["kept"] and got[i]["removed_lines"] == [1] for i in range(30))
    assert all(got[i]["kept"] and got[i]["removed_lines"] == [] for i in [*range(30, 60), 61])
    assert not got[60]["kept"]


def test_copies_of_a_page_do_not_protect_its_menu(spark):
    letters = lambda i: "".join("abcdefghij"[int(c)] for c in f"{i:03}")
    page = lambda i: "home news contact imprint of this made up site\n" + " ".join(f"own{letters(i)}{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    pages = [(i, page(i), "h") for i in range(150)]
    for rows in (pages, pages + [(i, page(7), "h") for i in range(150, 550)]):
        got = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        assert len(got) == len(rows) and all(r["removed_lines"] == [0] and r["kept"] for r in got)


def test_line_limits_equal_a_count(spark):
    # These made-up texts have one line of their own each; the others stand in many texts of one host, and in few of another.
    rng, word = random.Random(12), lambda n: "".join("abcdefghij"[int(c)] for c in str(n))
    shared = [" ".join(f"s{word(k)}{c}" for c in "abcd") for k in range(10)]
    texts = [[*rng.sample(shared, rng.randint(0, 10)), " ".join(f"own{word(i)}{c}" for c in "abcdefgh")] for i in range(120)]
    docs = [(None if i % 10 == 3 else i // 2, "\n".join(lines), "few" if i % 6 == 0 else "many", i) for i, lines in enumerate(texts)]
    got = quality.judge_documents(spark.createDataFrame(docs, "doc_id long, text string, source string, row int"), max_documents=25).collect()
    held = Counter((source, line) for _, text, source, _ in docs for line in text.split("\n"))
    want = []
    for doc_id, text, source, _ in docs:
        lines = text.split("\n")
        gone = [k for k, line in enumerate(lines) if held[source, line] > 25]
        n = 4 * len(lines) + 4
        want.append((doc_id, gone, n >= 10 and n - 4 * len(gone) >= 0.2 * n))
    assert Counter(map(repr, want)) == Counter(repr((r["doc_id"], r["removed_lines"], r["kept"])) for r in got)


def test_a_long_menu_does_not_make_its_pages_look_alike(spark):
    menu = [" ".join(f"menu{'abcdefghij'[k]}{'abcdefghijklmnopqrst'[j]}" for j in range(20)) for k in range(10)]
    letters = lambda i: "".join("abcdefghij"[int(c)] for c in f"{i:03}")
    own = lambda i, n: " ".join(f"own{letters(i)}{'abcdefghijklmnopqrstuvwxyz'[k]}" for k in range(n))
    rows = [(i, "\n".join([*menu, own(i, 20)]), "pages") for i in range(200)]
    article = [own(900 + k, 25) for k in range(10)]
    for i in range(200, 400):  # near-copies with one changed word
        lines = [line.split() for line in article]
        lines[i % 10][i % 25] = f"changed{letters(i)}"
        rows.append((i, "\n".join(map(" ".join, lines)), "copies"))
    got = {r["doc_id"]: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i]["removed_lines"] == [*range(10)] and not got[i]["kept"] for i in range(200))
    assert all(got[i]["removed_lines"] == [] and got[i]["kept"] for i in range(200, 400))


def test_later_blocks_of_lines_are_deleted(spark):
    line = lambda k: f"line {'abcdefghijkl'[k]} " + " ".join("abcdefghijkl"[(k + j) % 12] * 3 for j in range(10))
    rows = [(1, "\n".join(map(line, range(6)))), (2, "\n".join([line(7), line(2), "", line(3), line(8)])), (3, f"{line(9)}\nshort\n{line(1)}"), (4, "short")]
    got = {r["doc_id"]: r["removed_lines"] for r in line_dedup.common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [1, 3], 3: [], 4: []}


def test_a_block_repeated_in_a_document_goes_once(spark):
    block = [" ".join(f"{c}{d}" for d in "uvwxyz") for c in "abcd"]
    rows = [(1, "\n".join(block)), (2, "\n".join([*block, "between", *block])), (3, "\n".join([*"pqr"] * 30))]
    got = {r["doc_id"]: r["removed_lines"] for r in line_dedup.common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [0, 1, 2, 3], 3: []}


def test_blocks_are_found_whatever_holds_their_single_lines(spark):
    line = lambda k: " ".join(f"{'abcdefghijklmnopqrstuvwxyz'[k]}{c}" for c in "uvwxyz")
    block = [line(k) for k in range(10)]
    rows = [(k, f"{line(10 + k)}\n{block[k]}") for k in range(10)] + [(10, "\n".join(block[::-1]))]
    rows += [(11, "\n".join([line(20), *block, "end"])), (12, "\n".join([line(21), *block[:5], "", *block[5:], "end", line(22)]))]
    rows += [(13, "\n".join([*block[5:], line(23), *block[:5]]))]
    got = {r["doc_id"]: r["removed_lines"] for r in line_dedup.common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: [] for k in range(12)} | {12: [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12], 13: [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]}


def test_only_aligned_blocks_are_deleted():
    words = [10] * 9
    assert line_dedup.shared_lines([1, 2, 3, 4, 5, 6], words, [9, 2, 3, 8, 5, 6], 20) == [1, 2, 4, 5]
    assert line_dedup.shared_lines([1, 2, 3, 4, 5, 6], words, [5, 6, 7, 1, 2, 3], 20) == [0, 1, 2, 4, 5]  # moved
    assert line_dedup.shared_lines([1, 2, 3, 4], words, [1, 9, 2, 9, 3, 9, 4], 20) == []  # in order, but no block
    assert line_dedup.shared_lines([7, 0, 7, 7, 5], words, [7, 7, 0, 7, 4, 7], 20) == [0, 2, 3]


def test_patience_aligns_in_order():
    assert line_dedup.patience([1, 2, 3, 4, 5], [9, 2, 8, 4, 5]) == [(1, 1), (3, 3), (4, 4)]
    assert line_dedup.patience([1, 2, 3], []) == []
    a, b = [5, 1, 1, 2, 7, 3], [1, 1, 2, 6, 3, 5]
    pairs = line_dedup.patience(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs) >= 4


def test_variants_do_not_hide_a_copied_question(spark):
    # The questions are made up for this test.
    ask = lambda a, b, c: f"a farmer sells {a} eggs and {b} melons at the market and then buys {c} seeds for the next spring"
    texts = {1: f"{ask(12, 7, 30)} {ask(15, 8, 44)}", 2: f"{ask(3, 4, 5)} so {ask(6, 8, 9)}", 3: "a farmer sells 12 eggs", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ask(12, 7, 30))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.contaminated_documents(docs, benchmark).collect()) == [1, 2]


def test_short_questions_are_found_at_every_place(spark):
    # The question is made up for this test.
    rows = [(k, f"{'well ' * k}what is 12 times 7? nobody knows") for k in range(8)]
    benchmark = spark.createDataFrame([(1, "What is 12 times 7?")], "item_id long, text string")
    found = decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(r["doc_id"] for r in found.collect()) == [*range(8)]


def test_benchmark_search_reads_texts_once_and_keeps_slots_in_place(spark):
    # The question is made up for this test.
    question = "how many apples does Tom have - after 12 days with (3) friends?"
    benchmark = spark.createDataFrame([(1, question), (1, question), (None, question), (2, None)], "item_id long, text string")
    rows = [
        (1, f"... !\n{question}"), (1, "nothing else"), (None, question), (2, None), (3, ""), (4, "... ?"),
        (5, question.replace("Tom", "Ann-Li").replace("12", "[7]")), (5, None),
    ]
    found = decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1.0, 4, 1.0), (5, 1, 5 / 9, 2, 1.0)]
    assert "text#" not in found._jdf.queryExecution().executedPlan().toString()


def test_boilerplate_is_sought_among_common_lines_only(spark):
    # The pages are made up for this test.
    menu, own = "home  news 12 about us", lambda i: " ".join(chr(97 + i % 26) * 3 + chr(97 + k) + chr(97 + i // 26) for k in range(12))
    rows = [(i, "a", f"{menu}\n\n{own(i)}\n{menu.upper()}") for i in range(6)]
    rows += [(None, "a", rows[0][2]), (1, "a", f"{own(77)}\n{menu}"), (8, "b", f"{menu}\n{own(8)}"), (9, "a", None), (10, "a", ""), (11, "a", menu)]
    rows += [(20 + i, None, f"{own(20 + i)}\n{menu} today") for i in range(5)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_documents=4)
    got = Counter((r["doc_id"], r["kept"], *r["removed_lines"]) for r in judged.collect())
    twice, plain = [(i, True, 0, 3) for i in range(6)], [(1, True, 1), (8, True), (9, False), (10, False), (11, False, 0)]
    assert got == Counter([*twice, (None, True, 0, 3), *plain, *((20 + i, True, 1) for i in range(5))])
    assert "line_words" not in judged._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_its_formula(spark, odd_docs, odd_texts, order):
    tokens = {i: [*words(t, lower=True), None] for i, t in odd_texts.items()}
    padded = {i: [0] * (order - 1) + t for i, t in tokens.items()}
    train = [i for i in tokens if i % 4]
    count = Counter(w for i in train for w in tokens[i])
    levels = {order: Counter(tuple(padded[i][k : k + order]) for i in train for k in range(len(tokens[i])))}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter()
        for run, k in levels[n + 1].items():
            levels[n][run[1:]] += k if run[1] == 0 else 1
    context, follow = Counter(), defaultdict(lambda: [0, 0, 0, 0])
    for n in range(2, order + 1):
        for run, k in levels[n].items():
            context[run[:-1]] += k
            follow[run[:-1]][min(k, 3)] += 1
    total, known = sum(count.values()), len(count)
    less = {n: language_model.discounts(*(sum(c == k for c in runs.values()) for k in (1, 2, 3, 4))) for n, runs in levels.items()}
    kinds = sum(levels[1].values())
    rest = sum(less[1][min(k, 3)] for k in levels[1].values()) / kinds

    def chance(run: tuple) -> float:
        k, table = levels[len(run)][run], less[len(run)]
        own = max(k - table[min(k, 3)], 0)
        if len(run) == 1:
            return own / kinds + rest / (known + 1)
        if not context[run[:-1]]:
            return chance(run[1:])
        return (own + sum(x * y for x, y in zip(follow[run[:-1]], table)) * chance(run[1:])) / context[run[:-1]]

    start = next(run for run in levels[order] if 0 not in run)[:-1]
    assert sum(chance((*start, w)) for w in [*count, "unknown"]) == pytest.approx(1)
    model = language_model.train(odd_docs.where("doc_id % 4 != 0"), order)
    assert (model.train_tokens, model.distinct_tokens) == (total, known)
    for r in language_model.score(odd_docs, model).collect():
        own, runs = tokens[r["doc_id"]], padded[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(count[w] > 0 for w in own))
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (known + 1))) for w in own))
        assert r["score"] == pytest.approx(sum(math.log10(chance(tuple(runs[k : k + order]))) for k in range(len(own))))


def test_runs_merged_in_several_steps_have_the_same_counts(tmp_path, monkeypatch):
    texts = pa.RecordBatch.from_pydict({"text": [f"a b c{i % 7} a b" for i in range(60)]})
    kinds = []
    for limit in (10, 1_000_000):
        monkeypatch.setattr(language_model, "COMBINED_RUNS", limit)
        rows = language_model._count(iter([texts.slice(i, 5) for i in range(0, 60, 5)]), 3, 1)
        for length in (3, 2, 1):
            rows = list(language_model._merge(iter(rows), length, 1, str(tmp_path)))
        kinds.append([r["kinds"] for b in rows for r in b.to_pylist()])
    assert kinds[0] == kinds[1] and kinds[0][-1][4:] == [10, 17, 360]


def test_secrets_are_found_once_per_content_and_rule(spark, out_dir):
    # All credentials below are made up for this test.
    key = "AKIA" + "Z9" * 9
    texts = {1: f"😀 password = hunter22x, {key}", 2: "secret=token: abcdefgh token=abc " + "0f" * 13, 3: None, 4: f"😀 password = hunter22x, {key}"}
    versions = spark.createDataFrame(list(texts.items()), "path long, text string")
    found = {r["path"]: [tuple(f) for f in r["findings"]] for r in secrets.scan_versions(versions, f"{out_dir}/ledger").collect()}
    assert found == {1: [("assign", 2, 22), ("access", 24, 46)], 2: [("hex", 33, 59)], 3: [], 4: [("assign", 2, 22), ("access", 24, 46)]}
    ledger = lambda: spark.read.parquet(f"{out_dir}/ledger")
    assert ledger().count() == 3  # two paths share one content
    moved = spark.createDataFrame([(9, texts[1]), (10, "new text")], "path long, text string")
    again = {r["path"]: len(r["findings"]) for r in secrets.scan_versions(moved, f"{out_dir}/ledger").collect()}
    assert again == {9: 2, 10: 0} and ledger().count() == 4
    newer = (secrets.Rule("assign", "password = [a-z0-9]+", version=2), *secrets.RULES[1:])
    again = secrets.scan_versions(moved, f"{out_dir}/ledger", newer).where("path = 9").first()
    assert [tuple(f) for f in again["findings"]] == [("assign", 2, 22), ("access", 24, 46)]
    assert ledger().where("rules = array('assign@2')").count() == 2


def naive_secrets(text: str) -> list[tuple[str, int, int]]:
    found = []
    for place, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), place, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_a_search_in_every_text(spark, out_dir):
    # All credentials below are made up for this test.
    rng = random.Random(3)
    parts = ["password", "API-KEY", "api_key", "token", "secret", "'", '"', " ", ":", "=", "AKIA", "0F" * 12, "0f" * 13, "ab12" * 7, "Zz9_", "😀", "\n", "x.y-", "ghp_" + "a1" * 20]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(60))) for i in range(300)} | {300: None, 301: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    listed = lambda found: ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
    kinds = [r.kind for r in secrets.BASE_RULES]
    rows = queries.document_secrets(spark, out_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = naive_secrets(texts[r["doc_id"]] or "")
        base = [f for f in found if f[0] in kinds]
        assert [r[f"n_{k}"] for k in kinds] == [sum(f[0] == k for f in base) for k in kinds]
        assert r["base_sha256"] == hashlib.sha256(listed(base).encode()).hexdigest() and r["spans"] == listed(found)


def test_a_text_full_of_keys_takes_seconds(spark, out_dir):
    text = "\n".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(50_000))  # a made-up checksum file
    began = time.monotonic()
    found = secrets.scan_versions(spark.createDataFrame([(1, text)], "path long, text string"), f"{out_dir}/ledger").first()["findings"]
    assert len(found) == 50_000 and tuple(found[-1]) == ("hex", len(text) - 32, len(text))
    assert time.monotonic() - began < 60


OPERATORS = {
    "passages": passages.repeated_words, "similar": similarity.similar_documents, "quality": quality.judge_documents,
    "blocks": line_dedup.common_blocks, "model": lambda docs: language_model.score(docs, language_model.train(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_null_ids_and_repeated_rows(name, no_docs, loose_docs):
    assert OPERATORS[name](no_docs).collect() == []
    rows = OPERATORS[name](loose_docs).collect()
    assert len(rows) == (2 if name == "blocks" else 4)
    if name == "passages":
        assert all(r["n_removed"] == 0 for r in rows)
    if name == "similar":
        assert sorted(str(r["component_id"]) for r in rows) == ["1", "1", "1", "3"]
