"""Best-fit packing of documents into sequences by hierarchical merging.

Each task packs its share of the pieces best-fit. Nearly full bins are done; each of the others becomes one
item of the next round, in which several tasks' leftovers meet. Rounds go on until one task holds
what is left, or until every task has so many bins to choose from that a further merge saves
nothing. Only lengths and checksums travel, never texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.llm.rows import annotate, map_batches, stored
from taxilens.llm.vocabulary import text_encoder, vocabulary_file

VOCABULARY = "word_bpe_49k.json"
END_ID = 0
#: Unused places with which a bin still counts as nearly full.
SLACK = 4
#: Tasks whose leftovers meet in one task of the next round, and items that one task takes at least.
MERGE, ITEMS_PER_TASK = 8, 200_000

FOUND = "pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def token_pieces(docs: DataFrame, keep: list[str], capacity: int, text: str = "text", folder: str | None = None) -> DataFrame:
    """One row per piece: ``row``, its place in the document, length and checksum of its ids.

    A document is its ids and the end id. Only a longer one than ``capacity`` is cut; its last
    piece may be shorter. A null or empty text is the end id alone.
    """
    path = vocabulary_file(VOCABULARY, folder)

    def make():
        encode = text_encoder(path)
        end = np.array([END_ID], "<u4").tobytes()

        def scan(document: bytes | None) -> dict:
            ids = encode((document or b"").decode("utf-8", "replace")) + end
            return {"pieces": [
                {"piece": k, "start": a // 4, "length": len(own) // 4, "ids_crc32": zlib.crc32(own)}
                for k, a in enumerate(range(0, len(ids), 4 * capacity)) for own in [ids[a : a + 4 * capacity]]
            ]}

        return scan

    found = annotate(docs, text, make, FOUND, keep)
    return found.select("row", F.explode("found.pieces").alias("part")).select("row", "part.*")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items to bins, longest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with r free places is open
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[own].append(item)
        else:
            room, own = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(own)
        rooms |= 1 << (room - size)
    return bins


def _round(capacity: int) -> Callable:
    """One task's bins: ``size`` and ``members`` rows in, as many or fewer of them out."""

    def run(batches):
        items = list(batches)
        if not sum(len(x) for x in items):
            return
        sizes = np.concatenate([x.column(0).to_numpy() for x in items])
        widths = np.concatenate([pc.list_value_length(x.column(1)).to_numpy() for x in items])
        values = pa.concat_arrays([x.column(1).flatten() for x in items])
        firsts = np.cumsum(widths) - widths
        bins = best_fit(sizes, capacity)
        order = np.concatenate([np.arange(firsts[i], firsts[i] + widths[i]) for own in bins for i in own])
        ends = np.cumsum([0, *(widths[own].sum() for own in bins)]).astype(np.int32)
        packed = pa.ListArray.from_arrays(pa.array(ends), values.take(pa.array(order)))
        table = pa.Table.from_arrays([pa.array([int(sizes[own].sum()) for own in bins], pa.int64()), packed], ["size", "members"])
        yield from table.to_batches(max_chunksize=10_000)

    return run


def _place(batches):
    """One row per member of each sequence, with the total length of those before it."""
    for batch in batches:
        widths = pc.list_value_length(batch.column(1)).to_numpy()
        members = batch.column(1).flatten()
        lengths = members.field("length").to_numpy()
        before = np.cumsum(lengths) - lengths
        firsts = np.repeat(before[np.cumsum(widths) - widths], widths) if len(before) else before
        yield pa.RecordBatch.from_arrays([members, pa.array(np.repeat(batch.column(0).to_numpy(), widths)), pa.array(before - firsts, pa.int64())], ["member", "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces are dealt evenly over the tasks of the first round, so each sees the whole mix of
    lengths however the documents are stored. Every sequence is filled without gaps. Each round is
    stored, so a lost executor repeats no earlier round, and a repeated task cannot deal its bins
    differently.
    """
    items = stored(pieces.select(F.col("length").alias("size"), F.array(F.struct(*pieces.columns)).alias("members")), "packing")
    parts = max(1, -(-items.count() // items_per_task))
    items = items.repartition(parts) if parts > 1 else items.coalesce(1)
    done = []
    while True:
        bins = stored(map_batches(items, _round(capacity), items.schema), "packing")
        full = F.col("size") >= capacity - SLACK
        left = bins.where(~full).count()
        after = max(-(-parts // MERGE), -(-left // items_per_task), 1)
        if parts == 1 or after >= parts or not left:
            done.append(bins)
            break
        done.append(bins.where(full))
        items, parts = bins.where(~full).coalesce(after), after
    sequences = None
    for k, bins in enumerate(done):
        own = bins.select((F.monotonically_increasing_id() * F.lit(64) + F.lit(k)).alias("sequence_id"), "members")
        sequences = own if sequences is None else sequences.unionByName(own)
    schema = T.StructType([T.StructField("member", items.schema["members"].dataType.elementType), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return map_batches(sequences, _place, schema).select("member.*", "sequence_id", "offset")
