"""Token files: one wavelet matrix per shard.

A wavelet matrix stores a token sequence as one bit-plane per bit of the ids, highest first; below
each plane the tokens whose bit was 0 come first, then those whose bit was 1, each in order. With a
count of ones before every block of bits it answers, from the file alone: which token stands at a
place (``access``), how often a token occurs before a place (``rank``), where its k-th occurrence is
(``select``), and it gives back the whole sequence (``tokens``).
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.rows import column, map_batches
from taxilens.llm.vocabulary import text_encoder, vocabulary_file

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: Tokens after which a shard ends, at the end of a document.
SHARD_TOKENS = 1 << 20

_MAGIC, _HEADER, _BLOCK = b"WVM1", struct.Struct("<4sBQ"), 64  # bytes of a plane between two counts


@dataclass
class WaveletMatrix:
    """``planes``: packed bits; ``zeros``: zero bits of each plane; ``counts``: ones before each block."""

    size: int
    planes: list[np.ndarray]
    zeros: list[int]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        planes, zeros, counts = [], [], []
        own = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            bits = (own >> level & 1).astype(bool)
            planes.append(np.packbits(bits))
            counts.append(cls._ones_before(planes[-1]))
            rest = own[~bits]
            zeros.append(len(rest))
            own = np.concatenate([rest, own[bits]])
        return cls(len(ids), planes, zeros, counts)

    @staticmethod
    def _ones_before(plane: np.ndarray) -> np.ndarray:
        ones = np.bitwise_count(plane)
        blocks = np.add.reduceat(ones, np.arange(0, len(ones), _BLOCK), dtype=np.uint32) if len(ones) else ones.astype(np.uint32)
        return np.concatenate([[0], np.cumsum(blocks)]).astype("<u4")

    def to_bytes(self) -> bytes:
        parts = [_HEADER.pack(_MAGIC, len(self.planes), self.size)]
        for plane, zeros, counts in zip(self.planes, self.zeros, self.counts, strict=True):
            parts += [struct.pack("<Q", zeros), counts.tobytes(), plane.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, levels, size = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        at, width = _HEADER.size, -(-size // 8)
        blocks = -(-width // _BLOCK) + 1
        planes, zeros, counts = [], [], []
        for _ in range(levels):
            zeros.append(struct.unpack_from("<Q", data, at)[0])
            counts.append(np.frombuffer(data, "<u4", blocks, at + 8))
            planes.append(np.frombuffer(data, np.uint8, width, at + 8 + 4 * blocks))
            at += 8 + 4 * blocks + width
        return cls(size, planes, zeros, counts)

    def _ones(self, level: int, place: int) -> int:
        """Ones among the first ``place`` bits of a plane."""
        plane, byte = self.planes[level], place // 8
        start = byte // _BLOCK * _BLOCK
        total = int(self.counts[level][byte // _BLOCK]) + int(np.bitwise_count(plane[start:byte]).sum())
        return total + (int(plane[byte]) >> (8 - place % 8)).bit_count() if place % 8 else total

    def access(self, place: int) -> int:
        """The token at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (7 - place % 8) & 1
            ones = self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if bit else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end``, by default in the whole shard."""
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The place of the k-th occurrence of ``token``, from 0."""
        start, end = self._range(token, self.size)
        if not 0 <= k < end - start:
            raise IndexError(k)
        place = start + k
        for level in reversed(range(len(self.planes))):
            bit = place >= self.zeros[level]
            place = self._find(level, place - self.zeros[level] if bit else place, bit)
        return place

    def _find(self, level: int, k: int, bit: bool) -> int:
        """The place of the k-th bit equal to ``bit`` in a plane."""
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._ones(level, middle)
            low, high = (middle, high) if (ones if bit else middle - ones) <= k else (low, middle)
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        own = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            above = np.empty_like(own)
            above[~bits], above[bits] = own[: self.zeros[level]], own[self.zeros[level] :]
            own = above | (bits.astype(own.dtype) << (len(self.planes) - 1 - level))
        return own


def write_shards(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", folder: str | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all documents in ascending id order and write their shards as a table at ``path``.

    Each row is one shard: its place (``part``, ``start``: tokens before it in the part), its
    ``doc_ids`` and their ``lengths``, and its ``matrix``, the file format of ``WaveletMatrix``. A
    document is its ids and the end id, so a null or empty text is the end id alone. Null ids come
    first; rows that share an id follow each other in the order of their texts. Texts are ranged and
    sorted before they are encoded, so no text is encoded twice.
    """
    vocabulary = vocabulary_file(VOCABULARY, folder)
    source = docs.select(column(doc_id).cast("bigint").alias("doc_id"), column(text).cast("binary").alias("text"))
    ranged = source.repartitionByRange(F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")

    def run(batches):
        encode = text_encoder(vocabulary)
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        names, own = [], []

        def shard():
            ids = np.frombuffer(b"".join(own), "<u4")
            columns = [[part], [start], [len(ids)], [names], [[len(x) // 4 for x in own]], [WaveletMatrix.of(ids).to_bytes()]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["part", "start", "n_tokens", "doc_ids", "lengths", "matrix"])

        size = 0
        for batch in batches:
            for name, document in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(name)
                own.append(encode((document or b"").decode("utf-8", "replace")) + end)
                size += len(own[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    start, size = start + size, 0
                    names, own = [], []
        if own:
            yield shard()

    shards = map_batches(ranged, run, "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary")
    shards.write.option("compression", "zstd").parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Per document, from the shards alone: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; only one total per part is needed to know
    where a part begins.
    """
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    begins = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("begin"))
    placed = shards.join(begins, "part").select((F.col("begin") + F.col("start")).alias("start"), "doc_ids", "lengths", "matrix")

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                start, names, lengths, matrix = (x[k] for x in batch.columns)
                ids = WaveletMatrix.from_bytes(matrix.as_py()).tokens().astype("<u4")
                ends = np.cumsum(sizes := np.array(lengths.as_py(), np.int64))
                sums = [zlib.crc32(ids[b - n : b].tobytes()) for b, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([names.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(placed, run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
