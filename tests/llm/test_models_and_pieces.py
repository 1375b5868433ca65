"""Trained judges, piece encoding and benchmark search on small made-up inputs."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from mailnet.llm import classifier, decontamination, hash_files, pieces, queries, urls


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_restore_every_text(odd_docs, odd_texts, vocabulary):
    encoded = pieces.encode_documents(odd_docs, vocabulary)
    assert encoded.where("not restored").count() == 0
    decoded = {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, vocabulary).collect()}
    assert decoded == {i: t or "" for i, t in odd_texts.items()}


def test_pieces_have_the_highest_total_score():
    rng = random.Random(6)
    made = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(40)} | {"a", "b", "c", " "})
    plain = {text.encode(): 256 + k for k, text in enumerate(made)}
    scores = np.concatenate((np.full(256, -50.0), [-rng.uniform(1, 9) for _ in plain]))
    small = pieces.build_vocabulary(plain, [bytes([i]) for i in range(256)] + list(plain), scores, np.arange(256, dtype="int32"))
    for _ in range(200):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        raw = f" {word}".encode()
        best = [0.0] + [float("-inf")] * len(raw)
        for end in range(1, len(raw) + 1):
            best[end] = max(best[s] + scores[plain[raw[s:end]]] for s in range(end) if raw[s:end] in plain)
        assert sum(scores[i] for i in pieces.encode(pa.array([word]), small).to_pylist()[0]) == pytest.approx(best[-1])


def test_common_words_are_one_piece(spark, sf001, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = "The international community is responsible for education".split()
    assert [len(x) for x in pieces.encode(pa.array(words), vocabulary).to_pylist()] == [1] * len(words)
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    own = sum(map(len, pieces.encode(pa.array(texts), vocabulary).to_pylist()))
    assert own <= 1.02 * sum(map(len, model.encode(texts, num_threads=1)))


def test_questions_with_other_numbers_are_found(spark):
    rng = random.Random(3)
    filler = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    item = "A train leaves the old station at 40 km/h and after 3 hours it meets Anna near the river, how far did it go"
    changed = item.replace("40", "55").replace("3 hours", "7 minutes").replace("Anna", "Boris")
    muddled = "A train leaves the old station and then nobody knows what happened to it near the hill"
    docs = spark.createDataFrame(
        [(1, f"{filler(40)} {item} {filler(9)}"), (2, f"{filler(23)}\n{changed}. {filler(50)}"), (3, muddled), (4, None), (5, ""), (6, filler(80)), (None, item)],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["slots"] for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {(1, 7): 5, (2, 7): 5}


def test_url_rules_and_trees(spark):
    rows = [(i, f"https://{'spam-7' if i % 2 else 'good'}{i}.site.{'net' if i % 2 else 'org'}/a{'?x=1&y=2' * (i % 2)}") for i in range(200)]
    rules = (urls.UrlRule("org/", "allow"), urls.UrlRule("net/", "block"), urls.UrlRule("good4.site.org/a", "block"))
    odd = [(900, None), (901, "no scheme"), (902, "HTTP://WWW.Site.ORG"), (903, "x://spam-701.site.info/a?x=1&y=2"), (None, "x://good.site.info/a")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows + odd, "page_id long, url string"), rules).collect()}
    assert (got[4]["rule"], got[4]["verdict"], got[6]["verdict"], got[7]["verdict"]) == ("good4.site.org/a", "block", "allow", "block")
    assert (got[900]["host"], got[900]["path"], got[901]["host"]) == ("", "", "")
    assert (got[902]["host"], got[902]["path"], got[902]["rule"]) == ("www.site.org", "", None)
    assert (got[903]["verdict"], got[None]["verdict"]) == ("block", "allow")
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).collect() == []


def test_trees_agree_with_rules_they_have_not_seen(spark):
    # The hosts are made up. Blocked ones have long names with digits, on every ending.
    rng = random.Random(5)
    urls_of = lambda bad: f"https://{'promo-' + str(rng.randrange(10**6)) if bad else rng.choice(['blog', 'docs', 'news'])}.site{rng.randrange(40)}.{rng.choice(['org', 'net', 'info'])}/a"
    rows = [(i, urls_of(i % 2)) for i in range(1200)]
    hosts = {i: url.split("/")[2] for i, url in rows}
    rules = tuple({hosts[i]: urls.UrlRule(f"{hosts[i]}/", "block" if i % 2 else "allow") for i in range(80)}.values())
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(got) > 500 and sum((r["verdict"] == "block") == bool(r["page_id"] % 2) for r in got) >= 0.95 * len(got)


def test_quality_scores_hold_on_unseen_documents(spark, sf01):
    scored = queries.document_quality_scores(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_rules_without_examples(spark):
    nothing = spark.createDataFrame([], "a double, label int")
    assert classifier.fit_rules(nothing, ["a"]) == classifier.RuleEnsemble(0.0, {})


def test_pipeline_keeps_one_copy_of_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("removed", F.lit("clashes"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        before, docs = docs, corpus_pipeline.storage.write_table(kept, corpus_pipeline.storage.fresh_dir(spark, "test-stage"))
        assert 0.75 * before.count() <= docs.count() <= before.count(), name
    assert corpus_pipeline.piece_encoding(spark, docs, sf001).where("restored").count() == docs.count()


def test_stages_decide_row_by_row(spark, sf001):
    # The texts are made up. Ids are null or repeat, and rows recur.
    text = lambda k: " ".join(f"word{'abcdefghij'[k]}{'abcdefghijklmnopqrst'[j]}" for j in range(20))
    item = next(r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect() if r["text"])
    rows = [(1, text(1)), (1, "short"), (None, text(2)), (None, "short"), (None, text(2)), (3, text(3)), (4, text(3)), (None, f"{text(5)} {item}"), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "h", len(t or "")) for i, t in rows], spark.read.parquet(f"{sf001}/documents.parquet").schema)
    left = lambda stage, docs: sorted((r["doc_id"] or 0, r["text"] or "") for r in stage(spark, docs, sf001).collect())
    long = sorted((i or 0, t) for i, t in rows if t and t != "short")
    assert left(corpus_pipeline.quality_rules, docs) == long
    assert left(corpus_pipeline.line_deduplication, docs.where("doc_id = 3 or doc_id = 4")) == [(3, text(3))]
    assert left(corpus_pipeline.near_duplicates, docs.where("text != 'short'")) == sorted({*long} - {(4, text(3))})
    assert left(corpus_pipeline.benchmark_decontamination, docs) == sorted((i or 0, t or "") for i, t in rows if item not in (t or ""))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0, name


def test_stored_values_are_found_with_one_search_per_key(tmp_path, monkeypatch):
    search, sizes = hash_files._search, []
    monkeypatch.setattr(hash_files, "_search", lambda section, keys: sizes.append(len(keys)) or search(section, keys))
    keys = np.array([5, 7, 9, 11], np.uint64) << np.uint64(40)
    file = hash_files.store(str(tmp_path), keys[:3], np.array([[1], [2], [300]]))
    for sought, expected in ((keys, [1, 2, 300, 0]), (keys[2:3], [300]), (keys[:0], [])):
        sizes.clear()
        found = hash_files.find({3: file}, np.full(50 * len(sought), 3, np.uint64), np.tile(sought, 50), 1)
        assert found[:, 0].tolist() == expected * 50 and max(sizes, default=0) <= len(sought)
