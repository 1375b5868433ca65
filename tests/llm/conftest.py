"""Made-up documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, anchor string, block long, row string"
LETTERS = ["the", "of", "Red", "blue,", "é", "x1", "stone", "river", "42", "Über", "kilo", "sand."]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(LETTERS) + rng.choice(["", "", str(rng.randrange(40))]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Copies, near-copies, shared passages, repeated words, odd white space, null and empty texts."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 45)
    texts: dict[int, str | None] = {0: base, 1: None, 2: "", 3: " \n\t ", 4: "one", 5: "One", 6: "a b c d", 7: base, 8: base.upper()}
    for i in range(9, 40):
        words = base.split(" ")
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts[i] = " ".join(words)
    for i in range(40, 70):
        texts[i] = f"{sentence(rng, i)}\n{passage}\n{sentence(rng, 30)}"
    texts[70] = "again and " * 300
    texts[71] = "x" * 5000 + "\x0b" + sentence(rng, 30) + " tail\x1c" + "\r\n\n" + "日本 😀"
    texts[72] = sentence(rng, 6000)
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with columns whose names operators might use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "host", "a", 1, "r") for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def odd_tables(odd_docs, tmp_path_factory) -> str:
    """A folder whose documents table holds the texts."""
    folder = str(tmp_path_factory.mktemp("odd-tables"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def loose_docs(spark):
    """Null ids and repeated rows."""
    text = "some words that stand here more than once in this small made up table of texts for the test of odd rows"
    return spark.createDataFrame([(1, text, "h", "a", 1, "r")] * 2 + [(None, text, "h", "a", 1, "r"), (3, None, None, None, None, None)], SCHEMA)
