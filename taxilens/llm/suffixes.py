"""Exact removal of long repeated byte strings with suffix arrays.

A string of ``length`` bytes is repeated if it starts at two places of the corpus. Comparing all
suffixes of a corpus in one place is impossible, so equal strings are first brought together: each
string is assigned to its anchor, the short gram inside it whose hash is least. Strings that follow
each other mostly share an anchor and travel as one piece of text. Equal strings have equal anchors,
so every anchor can be solved on its own:

* one distinct piece that occurs once holds nothing repeated; if it occurs more often, all of it is;
* several distinct pieces are compared with a suffix array. It is built by two-stage sorting: only
  suffixes smaller than their successors are sorted directly, the others are induced by a scan over
  the buckets. Adjacent suffixes with a common prefix of ``length`` bytes are repeated strings.

An anchor with very many distinct pieces (a passage that a large part of the corpus quotes in
different surroundings) would be too much for one task. Its strings are counted one by one instead,
by a digest each, spread over the cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import column, map_batches, stored

LENGTH, GRAM = 400, 32
#: Distinct pieces of one anchor up to which one task compares them.
PIECES_PER_ANCHOR = 10_000
#: Strings that one suffix array covers, unless a single anchor has more.
STRINGS_PER_ARRAY = 200_000

_PLACE_BITS = np.uint64(28)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
_RANGES = "array<struct<first: int, last: int>>"


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (a power of two) at every place."""
    own = (text.astype(np.uint64) + np.uint64(1)) * _ODD[1]
    width = 1
    while width < size:
        own = own[:-width] * _ODD[0] + own[width:]
        own ^= own >> np.uint64(31)
        width *= 2
    return own * _ODD[1]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def anchored_pieces(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first string and number of strings of every piece, in text order.

    Among equal hashes the leftmost counts, so an anchor's place depends on the string alone.
    """
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = gram_hashes(np.frombuffer(text, np.uint8), gram)
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_least(ranked, length - gram + 1) & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    return hashes[anchors[starts]], starts, np.diff(np.append(starts, len(anchors)))


def two_stage_order(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` places in the order of their suffixes, exact for the first ``depth`` bytes.

    A suffix that is greater than its successor follows from the successor's rank, so besides the
    wanted ones only those up to the next directly sorted suffix take part.
    """
    points = np.frombuffer(text, np.uint8)
    n = len(points)
    places = np.arange(n)
    differs = np.append(points[1:] != points[:-1], True)
    turn = np.minimum.accumulate(np.where(differs, places, n)[::-1])[::-1]  # the last of each run of one byte
    rises = np.zeros(n, bool)
    inner = turn < n - 1
    rises[inner] = points[turn[inner]] < points[turn[inner] + 1]
    stop = np.minimum.accumulate(np.where(rises, places, n - 1)[::-1])[::-1]  # the next directly sorted suffix
    edges = np.zeros(n + 1, np.int64)
    own = np.flatnonzero(wanted)
    np.add.at(edges, own, 1)
    np.add.at(edges, stop[own] + 1, -1)
    needed = np.cumsum(edges[:-1]) > 0

    sizes = np.bincount(points[needed], minlength=256)
    ends = np.cumsum(sizes)
    order = [0] * int(ends[-1])
    direct = np.flatnonzero(needed & rises)
    bucket = points[direct]
    for byte in np.unique(bucket).tolist():
        sorted_places = sorted(direct[bucket == byte].tolist(), key=lambda i: text[i : i + depth])
        order[int(ends[byte]) - len(sorted_places) : int(ends[byte])] = sorted_places
    heads = (ends - sizes).tolist()
    before = np.full(n, -1, np.int64)  # the bucket of the preceding suffix, if it is to be induced
    before[1:] = np.where(needed[:-1] & ~rises[:-1], points[:-1].astype(np.int64), -1)
    if needed[n - 1]:  # the shortest suffix is greater than the empty one
        order[heads[points[n - 1]]] = n - 1
        heads[points[n - 1]] += 1
    before = before.tolist()
    for place in order:
        byte = before[place]
        if byte >= 0:
            order[heads[byte]] = place - 1
            heads[byte] += 1
    ranked = np.array(order, np.int64)
    return ranked[wanted[ranked]]


def repeated_strings(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its ``length``-byte strings occur again in any of the pieces."""
    text = b"".join(pieces)
    counts = np.array([len(x) - length + 1 for x in pieces])
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    wanted = np.zeros(len(text), bool)
    for a, n in zip(starts.tolist(), counts.tolist(), strict=True):
        wanted[a : a + n] = True
    order = two_stage_order(text, wanted, length)
    points, a, b = np.frombuffer(text, np.uint8), order[:-1], order[1:]
    alike = np.ones(len(a), bool)
    for k in {0, length // 4, length // 2, length - 1}:
        alike &= points[a + k] == points[b + k]
    near = np.flatnonzero(alike)
    common = near[[text[x : x + length] == text[y : y + length] for x, y in zip(a[near].tolist(), b[near].tolist(), strict=True)]] if len(near) else near
    repeated = np.zeros(len(text), bool)
    repeated[a[common]] = repeated[b[common]] = True
    return [repeated[x : x + n] for x, n in zip(starts.tolist(), counts.tolist(), strict=True)]


def _ranges(hits: np.ndarray) -> list[dict]:
    """Runs of true values, first and last."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hits, [False]]).astype(np.int8)))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def _scan(length: int, gram: int):
    def run(batches):
        met: dict[bytes, int] = {}  # two copies of a text show all that more would show
        for batch in batches:
            parts = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                met[name] = met.get(name, 0) + 1
                if met[name] > 2 or len(text) < length:
                    continue
                anchors, starts, counts = anchored_pieces(text, length, gram)
                digests = [xxhash.xxh3_64_intdigest(text[a : a + n + length - 1]) for a, n in zip(starts.tolist(), counts.tolist(), strict=True)]
                parts.append(([name] * len(starts), anchors, np.array(digests, np.uint64), starts, counts))
            if parts:
                names, *numbers = zip(*parts, strict=True)
                anchors, digests, starts, counts = (np.concatenate(x) for x in numbers)
                columns = [pa.array([x for own in names for x in own], pa.binary()), pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64)), pa.array(starts, pa.int32()), pa.array(counts, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["text_id", "anchor", "digest", "start", "strings"])

    return run


def _cut(length: int):
    def run(batches):
        met: set[tuple[int, int]] = set()
        for batch in batches:
            found = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
                for x in wanted:
                    if (key := (x["anchor"], x["digest"])) not in met:
                        met.add(key)
                        found.append((*key, x["crowded"], text[x["start"] : x["start"] + x["strings"] + length - 1]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.bool_(), pa.binary()), strict=True)], ["anchor", "digest", "crowded", "piece"])

    return run


def _compare(length: int):
    """Pieces sorted by anchor -> the repeated strings of each, several anchors to a suffix array."""

    def solve(own: dict[tuple[int, int], bytes]):
        hits = repeated_strings(list(own.values()), length)
        keys = [pa.array([k[i] for k in own], pa.int64()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*keys, pa.array([_ranges(x) for x in hits], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))], ["anchor", "digest", "ranges"])

    def run(batches):
        own: dict[tuple[int, int], bytes] = {}
        strings, last = 0, None
        for batch in batches:
            for anchor, digest, piece in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if anchor != last and strings >= STRINGS_PER_ARRAY:
                    yield solve(own)
                    own, strings = {}, 0
                last = anchor
                if (anchor, digest) not in own:
                    own[anchor, digest] = piece
                    strings += len(piece) - length + 1
        if own:
            yield solve(own)

    return run


def _strings(length: int):
    def run(batches):
        for batch in batches:
            for anchor, digest, piece in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                n = len(piece) - length + 1
                own = pa.array([xxhash.xxh3_128_digest(piece[k : k + length]) for k in range(n)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([anchor] * n), pa.array([digest] * n), pa.array(range(n), pa.int32()), own], ["anchor", "digest", "first", "string"])

    return run


def _remove(length: int):
    def run(batches):
        for batch in batches:
            found = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                spans: list[list[int]] = []
                for a, b in sorted((x["first"], x["last"] + length) for x in ranges or []):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    else:
                        spans.append([a, b])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                found.append((len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in spans], hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string())
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_bytes", "n_removed", "spans", "kept_sha256"])

    return run


def repeated_text(docs: DataFrame, keep: list[str], text: str = "text", length: int = LENGTH, gram: int = GRAM, pieces_per_anchor: int = PIECES_PER_ANCHOR) -> DataFrame:
    """Per document, the bytes covered by ``length``-byte strings that start anywhere else too.

    ``row``, ``n_bytes``, ``n_removed``, ``spans`` (maximal runs, byte places, end exclusive) and the
    SHA-256 of what is left. Strings never cross documents, may overlap, and are judged on the
    input. A null text is empty; texts shorter than ``length`` lose nothing; repeated rows are
    copies of each other and each gets its result.
    """
    body = F.coalesce(column(text).cast("binary"), F.lit(b""))
    source = docs.select(F.struct(*[column(c) for c in keep]).alias("row"), body.alias("text")).withColumn("text_id", F.unhex(F.md5("text")))
    pieces = stored(map_batches(source.select("text_id", "text"), _scan(length, gram), "text_id binary, anchor bigint, digest bigint, start int, strings int"), "repeats")

    anchors = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("digest") != F.max("digest")).alias("several")).where("n > 1")
    again = pieces.join(stored(anchors.select("anchor", "several"), "repeats"), "anchor")
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("strings") - 1).alias("last")))
    alike = again.where("not several").select("text_id", "start", whole.cast(_RANGES).alias("ranges"))

    several = stored(again.where("several").drop("several"), "repeats")
    distinct = several.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_id", "start", "strings")).alias("at"))
    crowds = distinct.groupBy("anchor").count().where(F.col("count") > pieces_per_anchor).select("anchor", F.lit(True).alias("crowd"))
    placed = distinct.join(crowds, "anchor", "left").select("at.text_id", F.struct("anchor", "digest", "at.start", "at.strings", F.coalesce("crowd", F.lit(False)).alias("crowded")).alias("piece"))
    wanted = placed.groupBy("text_id").agg(F.collect_list("piece").alias("wanted"))
    texts = map_batches(source.join(wanted, "text_id").select("row", "text", "wanted"), _cut(length), "anchor bigint, digest bigint, crowded boolean, piece binary")
    texts = stored(texts, "repeats")

    sorted_pieces = texts.where("not crowded").select("anchor", "digest", "piece").repartition("anchor").sortWithinPartitions("anchor", "digest")
    solved = map_batches(sorted_pieces, _compare(length), f"anchor bigint, digest bigint, ranges {_RANGES}")
    single = map_batches(texts.where("crowded").select("anchor", "digest", "piece").distinct(), _strings(length), "anchor bigint, digest bigint, first int, string binary")
    counted = single.join(single.groupBy("string").count().where("count > 1").select("string"), "string")
    crowded = counted.groupBy("anchor", "digest").agg(F.collect_list(F.struct("first", F.col("first").alias("last"))).cast(_RANGES).alias("ranges"))
    copied = distinct.where("n > 1").select("anchor", "digest", F.lit(None).cast(_RANGES).alias("ranges"))  # repeated as a whole
    verdicts = solved.unionByName(crowded).unionByName(copied)
    compared = several.join(verdicts, ["anchor", "digest"]).select("text_id", "start", F.coalesce("ranges", whole.cast(_RANGES)).alias("ranges"))

    hits = alike.unionByName(compared).select("text_id", "start", F.explode("ranges").alias("own"))
    spans = hits.groupBy("text_id").agg(F.collect_set(F.struct((F.col("start") + F.col("own.first")).alias("first"), (F.col("start") + F.col("own.last")).alias("last"))).alias("ranges"))
    marked = source.join(spans, "text_id", "left").select("row", "text", "ranges")
    schema = f"row {source.schema['row'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string"
    return map_batches(marked, _remove(length), schema)
