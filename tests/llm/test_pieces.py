"""SentencePiece encoding against the library itself, which has the same model."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from taxilens.llm import pieces, queries
from taxilens.llm.vocabulary import vocabulary_file


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_file(pieces.VOCABULARY))


@pytest.fixture(scope="module")
def model():
    return pieces.piece_model(vocabulary_file(pieces.VOCABULARY))


def ids(model, texts):
    return [memoryview(x).cast("I").tolist() for x in model.encode(texts)]


def test_runs_of_one_character(model, library):
    texts = [before + own * k + after for own in (" ", "a", "=", "\n", "▁") for k in range(70) for before in ("", "x") for after in ("", "b", "漢")]
    assert ids(model, texts) == library.encode(texts)


def test_pieces_in_any_order(model, library):
    own = random.Random(4)
    names = [library.id_to_piece(k).replace("▁", " ") for k in range(259, library.vocab_size())]
    texts = ["".join(own.choice(names).strip(" " * (k % 2)) for _ in range(own.randint(1, 30))) for k in range(3000)]
    texts += ["".join(own.choice("aab ") for _ in range(own.randint(1, 60))) for _ in range(3000)]
    assert ids(model, texts) == library.encode(texts)


@pytest.mark.parametrize("text", ["ab" * 300_000, " " * 600_000, "漢字" * 100_000, "thequickbrownfoxjumpsoverthelazydog" * 15_000])
def test_very_long_words(model, library, text):
    assert ids(model, [text])[0] == library.encode(text)


def test_any_ids_decode_like_the_library(model, library):
    own = random.Random(5)
    for _ in range(3000):
        some = [own.choice([own.randrange(library.vocab_size()), own.randrange(260), 28705, 35, 0, 1, 259]) for _ in range(own.randint(0, 8))]
        assert model.decode(some) == library.decode(some)


def test_documents(make_docs, odd_texts, library):
    texts = [*odd_texts, "<s> </s> <0x0A>", "a b　c﻿"]
    rows = pieces.encoded(make_docs(texts), ["doc_id", "found"], give_back=True)
    found = {r.row.doc_id: r.found for r in rows.collect()}
    assert {k: x.ids for k, x in found.items()} == {k: library.encode(x or "") for k, x in enumerate(texts)}
    assert {k: x.text for k, x in found.items()} == {k: x or "" for k, x in enumerate(texts)}
    back = pieces.decoded(rows.select("row.doc_id", "found.ids"), "ids", ["doc_id"]).collect()
    assert {r.row.doc_id: r.text for r in back} == {k: x.text for k, x in found.items()}
    assert pieces.encoded(make_docs([]), ["doc_id"]).count() == 0


def test_checksums(make_docs, odd_texts, library, tmp_path, spark):
    make_docs(odd_texts).write.parquet(f"{tmp_path}/documents.parquet")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {k: (len(own), digest(",".join(map(str, own))), digest(library.decode(own))) for k, own in enumerate(library.encode([x or "" for x in odd_texts]))}
    assert {r.doc_id: tuple(r)[1:] for r in queries.piece_round_trip(spark, str(tmp_path)).collect()} == expected
