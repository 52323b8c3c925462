"""SimHash near-duplicates found with the pigeonring principle.

The 64 bits of a fingerprint are cut into segments that stand on a ring. If two fingerprints differ
in at most ``distance`` bits, some chain of consecutive segments has, at every length, no more
differing bits than its share of the distance. Such a chain begins with an intact segment and keeps
three of its first five intact, so fingerprints are grouped by every choice of three intact
segments. Inside a group, pairs without such a chain are pruned before the full Hamming check.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.components import connected_components
from taxilens.llm.rows import annotate, map_batches, stored

SHINGLE_WORDS, DISTANCE = 4, 4
#: Segments that a pair within the distance leaves intact at least.
INTACT = 3
#: Fingerprints with three common segments that one task compares; larger groups are cut into blocks.
GROUP = 20_000
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's ``size``-word shingles, repeats included; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - size + 1)].tolist()
    ends = ends[min(size, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for k in range(0, len(starts), _BLOCK):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[k : k + _BLOCK], ends[k : k + _BLOCK], strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def segments(distance: int) -> list[int]:
    """Masks of ``distance + 3`` segments of nearly equal width that cover 64 bits."""
    cuts = [round(k * 64 / (distance + INTACT)) for k in range(distance + INTACT + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]


def within(one: np.uint64, others: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``others`` differ from ``one`` in at most ``distance`` bits."""
    masks = np.array(segments(distance), np.uint64)
    differing = np.bitwise_count((others ^ one) & masks[:, None]).astype(np.int16)
    ring = np.concatenate([differing, differing])
    chained = np.zeros(len(others), bool)
    for start in range(len(masks)):
        total, fits = np.zeros(len(others), np.int16), np.ones(len(others), bool)
        for k in range(len(masks)):
            total += ring[start + k]
            fits &= total * len(masks) <= distance * (k + 1)
            if not fits.any():
                break
        chained |= fits
    near = np.flatnonzero(chained)
    return near[np.bitwise_count(others[near] ^ one) <= distance]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly what links within ``distance`` connect, one fewer than members.

    From each fingerprint reached, only those not reached yet are compared, so a large group of
    near copies is exhausted after a few steps.
    """
    left, links = prints, []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = within(one, left, distance)
            links += [(int(one), int(x)) for x in left[near]]
            reached += list(left[near])
            left = np.delete(left, near)
    return links


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def similar_prints(prints: DataFrame, distance: int, group: int = GROUP) -> DataFrame:
    """Links (``node``, ``other``) between the distinct fingerprints (``print``, bigint).

    A group of over ``group`` fingerprints is dealt into blocks, and every two blocks meet in a task
    of their own, so no task holds more than about twice the size of a block.
    """
    choices = [sum(x) for x in combinations(segments(distance), INTACT)]
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits")) for k, m in enumerate(choices)])
    grouped = prints.select("print", F.explode(keys).alias("key")).select("key.choice", "key.bits", "print")
    sizes = grouped.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group)
    blocks = stored(sizes.select("choice", "bits", F.ceil(F.col("n") * 2 / group).cast("int").alias("blocks")), "simhash")
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    # texts of one block meet in each of its pairs; there are at least three blocks
    meetings = F.expr("transform(filter(sequence(0, blocks - 1), x -> x != block), x -> least(x, block) * blocks + greatest(x, block))")
    grouped = grouped.join(blocks, ["choice", "bits"], "left").withColumn("block", block)
    grouped = grouped.select("choice", "bits", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(meetings)).alias("pair"), "print")
    ordered = grouped.repartition("choice", "bits", "pair").sortWithinPartitions("choice", "bits", "pair")

    def links_of(choice, bits, pair, own):
        cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1]) | (pair[1:] != pair[:-1])) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(own)]])
        found = [x for a, b in zip(starts, ends, strict=True) if b - a > 1 for x in spanning_links(own[a:b], distance)]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])

    def run(batches):
        kept: list[np.ndarray] = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.uint64)]
        for batch in batches:
            own = [np.concatenate([old, new.to_numpy().view(old.dtype)]) for old, new in zip(kept, batch.columns, strict=True)]
            last = np.flatnonzero(np.any([x != x[-1] for x in own[:3]], axis=0)) if len(own[0]) else []
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            if cut:
                yield links_of(*(x[:cut] for x in own))
            kept = [x[cut:] for x in own]
        if len(kept[0]):
            yield links_of(*kept)

    return map_batches(ordered, run, "node bigint, other bigint")


def simhash_groups(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``row``, ``print``, ``component`` (the smallest id that links reach) and ``is_first``.

    ``is_first`` holds for exactly one row of each group, one with the smallest id.

    Fingerprints link at ``distance`` or fewer differing bits, and links carry on over others. Rows
    without a word share the fingerprint 0 and link like any other. A null id never names a group
    unless all its ids are null. Each distinct fingerprint is compared once, so exact copies cost
    nothing.
    """
    def scan(document: bytes | None) -> dict:
        return {"print": _signed(fingerprint(document, shingle_words))}

    named = keep if doc_id in keep else [*keep, doc_id]
    printed = annotate(docs, text, lambda: scan, "print bigint", named)
    printed = stored(printed.select("row", F.monotonically_increasing_id().alias("place"), "found.print"), "simhash")
    own = F.col("row").getField(doc_id)
    first = F.struct(own.isNull().alias("unnamed"), own.alias("id"), "place")
    groups = printed.groupBy("print").agg(F.min(first).alias("first"))
    roots = connected_components(similar_prints(groups.select("print"), distance))
    linked = groups.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("component", "print"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    named_prints = linked.select("print", "root").join(firsts, "root").select("print", "first")
    return printed.join(named_prints, "print").select("row", "print", F.col("first.id").alias("component"), (F.col("place") == F.col("first.place")).alias("is_first"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The documents in their own columns, of each near-duplicate group only the one with the smallest id."""
    return simhash_groups(docs, docs.columns, doc_id, text, shingle_words, distance).where("is_first").select("row.*")
