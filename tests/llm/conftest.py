"""Small corpora made up for the tests, with odd rows, and plain versions of what operators compute."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, kept string, length string"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus_rows() -> list[tuple]:
    """Documents of random words: copies, near copies, shared passages, and odd texts. The last
    columns only clash with names that operators use."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdeéß中", k=chance.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    base, passage = [text(150) for _ in range(6)], text(60)
    texts = [None, "", " \n\t", "one", "one", "Two words", "two WORDS", "<|endoftext|> don't stop  ", "x" * 5000, "ab " * 700, text(5000)]
    texts += base + base[:2]
    for b in base:
        for edits in (1, 4, 12):
            parts = b.split(" ")
            for _ in range(edits):
                parts[chance.randrange(len(parts))] = "edited"
            texts.append(" ".join(parts))
        texts.append(f"{text(30)} {passage}\n{text(chance.randint(1, 40))}")
    chance.shuffle(texts)
    return [(i * 7 % 1009, t, "a", None, "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus(spark):
    return spark.createDataFrame(corpus_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def without_id(spark):
    """Two equal rows without an id."""
    return spark.createDataFrame([(None, "the same words again and again here", None, None, None)] * 2, SCHEMA)
