"""Alignment of two tokenizers over the same texts.

Both tokenize each text; where a token of one ends at the same byte as a token of the other, the text
is cut. The cuts are the common keys of two dictionaries from token ends to token numbers. Between two
cuts lies a group: the shortest stretches of ids that stand for the same bytes. The two tokens that end
a group together are linked, and the links of all texts tell which ids of the tokenizers match best.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.pieces import VOCABULARY as B_VOCABULARY
from taxilens.llm.pieces import piece_model
from taxilens.llm.rows import annotate_batches, stored
from taxilens.llm.vocabulary import rank_encoder, vocabulary_file

A_VOCABULARY = "byte_bpe_50k.tiktoken"
#: Different pairs of ids whose counts are sent to every task, 16 bytes each; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

FOUND = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a: int, b: int, n: int>>"


def common_cuts(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the tokens on both sides that end at the same byte, in order."""
    a_at = dict(zip(a_ends, range(len(a_ends)), strict=True))
    b_at = dict(zip(b_ends, range(len(b_ends)), strict=True))
    common = sorted(a_at.keys() & b_at.keys())
    return tuple(np.fromiter(map(own.__getitem__, common), np.int64, len(common)) for own in (a_at, b_at))


class Aligner:
    """Aligns the byte-level ids of a blank and a text with the piece ids of the text."""

    def __init__(self, a_path: str, b_path: str, digest: bool = False):
        self.digest = digest
        (self.a_encode, self.a_bytes), self.b_model = rank_encoder(a_path), piece_model(b_path)
        self.b_bytes = self.b_model.bytes
        self.a_lengths, self.b_lengths = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        # each id with the mark that follows it: within a group, and at the end of its half
        self.names = [f"{k}{mark}".encode() for own, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for k in range(len(own))]

    def groups(self, a: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The groups as text, ``a1,a2|b1;a3|b2,b3``, and the two ids that end each of them."""
        a_cuts, b_cuts = common_cuts(self.a_lengths[a].cumsum().tolist(), b_ends.tolist())
        a_sizes, b_sizes = a_cuts + 1, b_cuts + 1
        a_sizes[1:] -= a_cuts[:-1] + 1
        b_sizes[1:] -= b_cuts[:-1] + 1
        # every group's ids of one side, then those of the other
        a_places = np.arange(len(a)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)
        b_places = np.arange(len(b)) + np.repeat(a_cuts + 1, b_sizes)
        a_names, b_names = a.copy(), b + 2 * len(self.a_bytes)
        a_names[a_cuts] += len(self.a_bytes)
        b_names[b_cuts] += len(self.b_bytes)
        order = np.empty(len(a) + len(b), np.int64)
        order[a_places], order[b_places] = a_names, b_names
        return b"".join(map(self.names.__getitem__, order.tolist()))[:-1], a[a_cuts], b[b_cuts]

    def align(self, texts: list[bytes | None]) -> pa.StructArray:
        own = [x or b"" for x in texts]
        counts, listed, keys, times = [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        read = [x.decode("utf-8", "replace") for x in own]
        for text, data, b in zip(read, own, self.b_model.encode(read), strict=True):
            a = np.array(self.a_encode(" " + text) if text else [], np.int64)
            b = np.frombuffer(b, "<u4").astype(np.int64)
            b_ends = self.b_lengths[b].cumsum()
            # both write a text as it is, but for the piece model's sign for a blank, which is longer
            if not text or text.encode() != data or b_ends[-1] != len(data) + 1:
                counts.append((0, 0, 0, 0))
                listed.append(b"")
                continue
            groups, a_last, b_last = self.groups(a, b, b_ends)
            pairs, n = np.unique(a_last << 32 | b_last, return_counts=True)
            counts.append((len(a), len(b), len(a_last), len(pairs)))
            listed.append(sha256(groups).hexdigest().encode() if self.digest else groups)
            keys.append(pairs)
            times.append(n)
        n_a, n_b, n_groups, n_pairs = np.array(counts, np.int64).reshape(-1, 4).T
        pairs, n = np.concatenate(keys), np.concatenate(times)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, n)], ["a", "b", "n"])
        links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_pairs)]), pa.int32()), links)
        return pa.StructArray.from_arrays([pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(listed, pa.binary()).cast(pa.string()), links], ["n_a", "n_b", "n_groups", "groups", "links"])


def aligned(docs: DataFrame, keep: list[str], text: str = "text", folder: str | None = None, digest: bool = False) -> DataFrame:
    """Per document, ``row`` and ``found``: token counts, groups, and links between the tokenizers' ids.

    ``groups`` lists the groups in order, ids of both sides in decimal: ``a1,a2|b1;a3|b2,b3``. ``links``
    counts each pair of ids that end a group together. The groups are several times as long as the text;
    with ``digest`` only their SHA-256, in hexadecimal, leaves the task. A null or empty text, and one whose ids do not
    give back its bytes, has no tokens. Repeated rows repeat, an empty table gives an empty one, and a
    text of any length is aligned as a whole.
    """
    a_path, b_path = vocabulary_file(A_VOCABULARY, folder), vocabulary_file(B_VOCABULARY, folder)
    return annotate_batches(docs, text, lambda: Aligner(a_path, b_path, digest).align, FOUND, keep)


def link_counts(rows: DataFrame, links: str = "links") -> DataFrame:
    """Every linked pair of ids: ``a``, ``b``, its ``count`` in all rows, and whether ``a`` is ``best`` for ``b``."""
    counts = rows.select(F.inline(links)).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def scored(rows: DataFrame, links: str = "links", broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """The rows without their ``links``, but with ``n_links``, ``n_best`` and ``count_sum``.

    These say how many links a row has, how many of them hold the best partner of their second id, and
    the sum of their counts over all rows. The counts of all pairs go to every task if they are few
    enough, as the size of both vocabularies suggests; else the links are shuffled to them.
    """
    own = stored(rows.select(F.struct(*rows.drop(links).columns).alias("row"), F.col(links).alias("links"), F.monotonically_increasing_id().alias("place")), "alignment")
    counts = stored(link_counts(own), "alignment")
    if counts.limit(broadcast_pairs + 1).count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    single = own.select("place", F.inline("links")).join(counts, ["a", "b"])
    sums = single.groupBy("place").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return own.select("place", "row").join(sums, "place", "left").select("row.*", *[F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")])
