"""Small document tables for the corpus operators. All texts, secrets included, are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, found string"


def prose(seed: int, words: int) -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choice(["ba", "ko", "lu", "mi", "ten", "ra", "sol", "vi"]) for _ in range(own.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Texts (or id and text pairs) -> a table with extra columns whose names the operators use too."""

    def make(texts):
        pairs = [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(texts)]
        return spark.createDataFrame([(k, x, "en", "s", len(x or ""), "r", "f") for k, x in pairs], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, repeats, ties, marks, many scripts and a very long text."""
    base = prose(1, 120)
    return [None, "", " \n\t ", "word", base, base, base + " end", "a" * 900, "\x00\x01 é ß 漢字 🙂 " * 40, prose(2, 30_000), base.upper(), "\n".join([prose(3, 9)] * 5), "  two  blanks\t\nand tabs \n\n"]
