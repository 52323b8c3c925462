"""SentencePiece encoding by vectorised merge rounds, and decoding.

The texts of a batch are cut into words, and the words that are new become one flat array of symbols.
In each round every word merges the pair that the vocabulary ranks first, leftmost first, all words at
once; then the array is compacted. A word is cut further wherever no piece of the vocabulary reaches
across two neighbouring symbols, so even a text without any blank falls into short stretches that
merge side by side. Characters that are in no piece become the ids of their UTF-8 bytes.
"""

from __future__ import annotations

import codecs
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.llm.rows import annotate_batches, column, map_batches
from taxilens.llm.vocabulary import CACHE_ENTRIES, vocabulary_file

VOCABULARY = "piece_bpe_32k.model"

_BLANK = "▁"  # how pieces write a blank
_OPEN, _CLOSED = np.int32(2**31 - 2), np.int32(2**31 - 1)  # ranks of pairs that do not merge: yet, ever
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("taxilens.mark", _one_mark_a_byte)


class _Pairs:
    """Pairs of symbols that stand together in some piece: the rank and the id of what they merge into."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray, merged: np.ndarray):
        self.bits = int(len(keys) * 3).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks, self.merged = np.full(1 << self.bits, _CLOSED, np.int32), np.zeros(1 << self.bits, np.int32)
        slots, rest, self.tries = self._slot(keys), np.arange(len(keys)), 0
        while len(rest):  # every key takes the first free slot from its own on
            self.tries += 1
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[rest[free]]
            own = self.keys[slots] == keys[rest]
            self.ranks[slots[own]], self.merged[slots[own]] = ranks[rest[own]], merged[rest[own]]
            slots, rest = slots[~own] + 1 & len(self.keys) - 1, rest[~own]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _STEP >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; pairs that no piece holds are closed."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        slots = self._slot(keys)
        for _ in range(self.tries):
            missed = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
            if not len(missed):
                break
            slots[missed] = slots[missed] + 1 & len(self.keys) - 1
        found = self.keys[slots] == keys
        return np.where(found, self.ranks[slots], _CLOSED), self.merged[slots]


class PieceModel:
    """A byte-pair model with byte fallback that keeps texts as they are and puts a blank before them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        names = [model.id_to_piece(k) for k in range(size)]
        plain = [k for k in range(size) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
        #: The UTF-8 bytes that each id stands for; control ids stand for nothing.
        self.bytes = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        for k in range(size):
            if model.is_byte(k):
                self.byte_ids[int(names[k][3:-1], 16)] = k
                self.bytes[k] = bytes([int(names[k][3:-1], 16)])
            elif model.is_unknown(k):
                self.bytes[k] = " ⁇ ".encode()
        for k in plain:
            self.bytes[k] = names[k].replace(_BLANK, " ").encode()
        scores = np.array([model.get_score(k) for k in plain])
        order = np.unique(-scores, return_inverse=True)[1]  # equal scores share a rank
        self._build([names[k] for k in plain], np.array(plain, np.int32), order.astype(np.int32))
        blanks = max((len(names[k]) for k in plain if not names[k].strip(_BLANK)), default=1)
        # a run of blanks merges from the left into the longest piece of blanks
        self._words = re.compile(rf" {{{blanks}}}(?= {{{blanks}}})| *[^ \n]+| *\n| +")
        self.cache: dict[str, bytes] = {}

    def _build(self, names: list[str], ids: np.ndarray, ranks: np.ndarray) -> None:
        """All pairs of pieces that follow each other inside a piece."""
        points = np.frombuffer("".join(names).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        ends = np.repeat(np.cumsum(lengths), lengths)
        own = dict(zip(names, range(len(names)), strict=True))
        text, longest = "".join(names), int(lengths.max())
        inside = np.full((longest + 1, len(points)), -1, np.int32)  # the piece of each length at each place
        for n in range(1, longest + 1):
            at = np.flatnonzero(np.arange(len(points)) + n <= ends)
            inside[n, at] = [own.get(text[i : i + n], -1) for i in at.tolist()]
        self.symbols = np.full(0x110000, -1, np.int32)
        single = lengths == 1
        self.symbols[points[np.cumsum(lengths)[single] - 1]] = ids[single]
        found = []
        for n in range(1, longest):
            for m in range(1, longest - n + 1):
                at = np.flatnonzero(inside[n, : len(points) - n] >= 0)
                at = at[inside[m, at + n] >= 0]
                at = at[at + n + m <= ends[at]]
                found.append(np.stack([inside[n, at], inside[m, at + n], inside[n + m, at]]))
        left, right, merged = np.concatenate(found, axis=1)
        keys, first = np.unique(ids[left].astype(np.int64) << 32 | ids[right], return_index=True)
        merged = merged[first]
        self.pairs = _Pairs(keys, np.where(merged >= 0, ranks[merged], _OPEN).astype(np.int32), np.where(merged >= 0, ids[merged], -1).astype(np.int32))

    def _merge(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols and the places where they begin."""
        places = np.arange(len(symbols))
        ranks, merged = np.full(len(symbols), _CLOSED, np.int32), np.zeros(len(symbols), np.int32)
        ranks[:-1], merged[:-1] = self.pairs.find(symbols[:-1], symbols[1:])
        done = []
        while len(symbols):
            firsts = np.flatnonzero(np.concatenate([[True], ranks[:-1] == _CLOSED]))  # of stretches that merge on their own
            widths = np.diff(np.append(firsts, len(symbols)))
            least = np.minimum.reduceat(ranks, firsts)
            going = np.repeat(least < _OPEN, widths)
            if not going.all():
                done.append((symbols[~going], places[~going]))
                symbols, places, ranks, merged = (x[going] for x in (symbols, places, ranks, merged))
                widths, least = (x[least < _OPEN] for x in (widths, least))
                if not len(symbols):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(least, widths))
            # of pairs that overlap, every second one
            new_run = np.concatenate([[True], np.diff(chosen) > 1])
            run = np.cumsum(new_run) - 1
            chosen = chosen[(np.arange(len(chosen)) - np.flatnonzero(new_run)[run]) % 2 == 0]
            chosen = self._in_turn(symbols, ranks, merged, chosen, np.repeat(np.arange(len(widths)), widths)[chosen])
            symbols[chosen] = merged[chosen]
            ranks[chosen] = ranks[chosen + 1]  # a closed end stays closed
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            at = chosen - np.arange(len(chosen))
            symbols, places, ranks, merged = (x[keep] for x in (symbols, places, ranks, merged))
            beside = np.zeros(len(symbols), bool)
            beside[at], beside[at[at > 0] - 1] = True, True
            changed = np.flatnonzero(beside & (ranks != _CLOSED))
            ranks[changed], merged[changed] = self.pairs.find(symbols[changed], symbols[changed + 1])
        out, begin = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, places)
        order = np.argsort(begin, kind="stable")
        return out[order], begin[order]

    def _in_turn(self, symbols, ranks, merged, chosen, stretch) -> np.ndarray:
        """The merges up to the first of each stretch that makes a pair which would come before the next."""
        same = stretch[1:] == stretch[:-1]
        several = np.append(same, False) | np.insert(same, 0, False)
        if not several.any():
            return chosen
        own, group = chosen[several], stretch[several]
        now = merged[own]
        before = symbols[np.maximum(own - 1, 0)]
        follows = np.concatenate([[False], own[1:] == own[:-1] + 2])
        before[follows] = now[np.flatnonzero(follows) - 1]
        soon = self.pairs.find(now, symbols[np.minimum(own + 2, len(symbols) - 1)])[0]
        soon[ranks[own + 1] == _CLOSED] = _CLOSED
        left = self.pairs.find(before, now)[0]
        left[(own == 0) | (ranks[np.maximum(own - 1, 0)] == _CLOSED)] = _CLOSED
        stops = np.minimum(soon, left) <= ranks[own]
        earlier = np.cumsum(stops) - stops
        firsts = np.concatenate([[True], group[1:] != group[:-1]])
        late = earlier > earlier[firsts][np.cumsum(firsts) - 1]
        keep = np.ones(len(chosen), bool)
        keep[np.flatnonzero(several)[late]] = False
        return chosen[keep]

    def _encode_words(self, words: list[str]) -> None:
        """Add the packed ids of new words to the cache."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).replace(" ", _BLANK).encode("utf-32-le", "replace"), "<u4")
        symbols = self.symbols[points]
        ends = np.cumsum(lengths)
        # words stand apart: an unknown symbol between them closes both sides
        apart = np.insert(symbols, ends[:-1], -1)
        own, begin = self._merge(apart.copy())
        word = np.searchsorted(ends + np.arange(len(words)), begin, "right")
        real = np.ones(len(apart), bool)
        real[ends[:-1] + np.arange(len(words) - 1)] = False
        keep = real[begin]
        own, word, begin = own[keep], word[keep], (begin - word)[keep]
        unknown = np.flatnonzero(own < 0)
        if len(unknown):  # as many ids as the character has bytes
            spelled = [chr(c).encode("utf-8", "replace") for c in points[begin[unknown]].tolist()]
            counts = np.ones(len(own), np.int64)
            counts[unknown] = [len(x) for x in spelled]
            own, word = np.repeat(own, counts), np.repeat(word, counts)
            own[own < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        data = own.astype("<u4").tobytes()
        cuts = (np.searchsorted(word, np.arange(len(words) + 1)) * 4).tolist()
        self.cache.update(zip(words, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self._words.findall(" " + x.replace(_BLANK, " ")) if x else [] for x in texts]
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        new = set().union(*split).difference(self.cache)
        if new:
            self._encode_words(list(new))
        ids = self.cache.__getitem__
        return [b"".join(map(ids, x)) for x in split]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the blank before it; each stray byte becomes one mark."""
        data = b"".join(map(self.bytes.__getitem__, ids))
        first = next((k for k in ids if self.bytes[k]), None)
        if first is not None and data.startswith(b" ") and self.byte_ids[32] != first and not self.bytes[first].startswith(" ⁇".encode()):
            data = data[1:]
        return data.decode("utf-8", "taxilens.mark")


_MODELS: dict[str, PieceModel] = {}  # holds the model used last


def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once per process."""
    if path not in _MODELS:
        _MODELS.clear()
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def _lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(x) // 4 for x in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encoded(docs: DataFrame, keep: list[str], text: str = "text", folder: str | None = None, give_back: bool = False) -> DataFrame:
    """Per document, ``row`` and ``found.ids``: the ids of its whole text, without begin and end ids.

    With ``give_back``, ``found.text`` is the text that the ids decode to. Null and empty texts have
    no ids and an empty text, repeated rows repeat, an empty table gives an empty one, and a text of
    any length is encoded as a whole, in time about proportional to its length.
    """
    path = vocabulary_file(VOCABULARY, folder)

    def make():
        model = piece_model(path)

        def run(texts):
            ids = model.encode([(x or b"").decode("utf-8", "replace") for x in texts])
            if not give_back:
                return pa.StructArray.from_arrays([_lists(ids)], ["ids"])
            return pa.StructArray.from_arrays([_lists(ids), pa.array([model.decode(np.frombuffer(x, "<u4").tolist()) for x in ids])], ["ids", "text"])

        return run

    return annotate_batches(docs, text, make, "ids array<int>, text string" if give_back else "ids array<int>", keep)


def decoded(rows: DataFrame, ids: str, keep: list[str], folder: str | None = None) -> DataFrame:
    """Per row, the ``keep`` columns in ``row`` and in ``text`` what the column ``ids`` stands for.

    Null and empty lists give an empty text.
    """
    path = vocabulary_file(VOCABULARY, folder)
    source = rows.select(F.struct(*[column(c) for c in keep]).alias("row"), F.coalesce(column(ids), F.array()).cast("array<int>").alias("ids"))

    def run(batches):
        decode = piece_model(path).decode
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(decode, batch.column(1).to_pylist()), pa.string())], ["row", "text"])

    return map_batches(source, run, T.StructType([source.schema["row"], T.StructField("text", T.StringType())]))
