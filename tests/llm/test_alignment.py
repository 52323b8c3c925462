"""Alignment of two tokenizers against a direct comparison of token ends."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxilens.llm import alignment, queries
from taxilens.llm.vocabulary import rank_encoder, vocabulary_file


def ends(lengths):
    return {sum(lengths[: k + 1]): k for k in range(len(lengths))}


@pytest.fixture(scope="module")
def direct():
    """Text -> token counts, linked ids and groups."""
    a_path, b_path = vocabulary_file("byte_bpe_50k.json"), vocabulary_file(alignment.B_VOCABULARY)
    a_model, b_model = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    spelled = rank_encoder(vocabulary_file(alignment.A_VOCABULARY))[1]

    def width(k):
        return 1 if b_model.is_byte(k) else len(b_model.id_to_piece(k).replace("▁", " ").encode())

    def run(text):
        if not text or "▁" in text:
            return 0, 0, [], ""
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        assert b"".join(spelled[k] for k in a).decode() == " " + text
        a_ends, b_ends = ends([len(spelled[k]) for k in a]), ends([width(k) for k in b])
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            m, n = a_ends[end] + 1, b_ends[end] + 1
            groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
            links.append((a[m - 1], b[n - 1]))
            i, j = m, n
        assert (i, j) == (len(a), len(b))
        return len(a), len(b), links, ";".join(groups)

    return run


@pytest.fixture(scope="module")
def texts(odd_texts):
    own = [x if x is None or len(x) < 20_000 else x[:9000] for x in odd_texts]
    return [*own, "<|endoftext|> plain", "a▁b", "naïve façade — “quoted”…", "x = {1: 'b'}  # 2,000.5\n\treturn"]


def test_groups_and_links(make_docs, texts, direct):
    found = {r.row.doc_id: r.found for r in alignment.aligned(make_docs(texts), ["doc_id", "found"]).collect()}
    for k, text in enumerate(texts):
        n_a, n_b, links, groups = direct(text)
        own = found[k]
        assert (own.n_a, own.n_b, own.n_groups, own.groups) == (n_a, n_b, len(links), groups)
        assert {(x.a, x.b): x.n for x in own.links} == Counter(links)
    assert alignment.aligned(make_docs([]), ["doc_id"]).count() == 0


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_scores(make_docs, texts, direct, broadcast_pairs):
    found = alignment.aligned(make_docs(texts), ["doc_id"]).select("row.doc_id", "found.links")
    rows = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in alignment.scored(found, broadcast_pairs=broadcast_pairs).collect()}
    own = [direct(x)[2] for x in texts]
    counts = Counter(x for links in own for x in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert rows == {k: (len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)) for k, links in enumerate(own)}


def test_a_very_long_text(make_docs, odd_texts):
    text = max((x or "" for x in odd_texts), key=len) * 5
    own = alignment.aligned(make_docs([text]), ["doc_id"]).first().found
    assert own.n_groups == sum(x.n for x in own.links) == own.groups.count("|")


def test_checksums(make_docs, texts, direct, tmp_path, spark):
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.tokenizer_alignment(spark, str(tmp_path)).collect():
        n_a, n_b, links, groups = direct(texts[r.doc_id])
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, len(links), len(links), groups and hashlib.sha256(groups.encode()).hexdigest())
