"""Benchmark decontamination with a suffix automaton of the test items.

The items' words form one automaton. Every document streams through it word by word while the
length of the longest match ending at the current word is tracked. Where that length reaches the
window, or covers a whole short item, the matched words are hit. The benchmark is a bounded test
set: its size is checked before it is sent to the executors, and the documents are never shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import annotate, column, with_text

#: Largest benchmark, in bytes of text, that is held in every executor.
MAX_ITEM_BYTES = 32_000_000

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a blank.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")

#: Share of hit words above which a document is a copy of the test set and goes as a whole.
MAX_COVERAGE = 0.5

FOUND = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: bigint, end: bigint>>, clean binary"


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


class ItemAutomaton:
    """All word sequences that occur in the items, with the windows each of them completes.

    The items are joined into one sequence, a unique mark after each, so no match crosses items.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for k, (_, item) in enumerate(items):
            for w in item:
                last = self._extend(last, self.ids.setdefault(w, len(self.ids)))
            last = self._extend(last, -1 - k)
        self._complete(items)

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.length) - 1

    def _extend(self, last: int, symbol: int) -> int:
        new = self._state(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and symbol not in self.next[p]:
            self.next[p][symbol] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][symbol]
            if self.length[q] > self.length[p] + 1:
                copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
                while p >= 0 and self.next[p].get(symbol) == q:
                    self.next[p][symbol] = copy
                    p = self.link[p]
                self.link[q] = copy
                q = copy
            self.link[new] = q
        return new

    def _complete(self, items: list[tuple[str, list[bytes]]]) -> None:
        """For each state, the items whose window, or whose whole short text, ends there."""
        ends: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            size = min(self.window, len(item))
            state = matched = 0
            for k, w in enumerate(item if size else []):
                state, matched = self.step(state, matched, self.ids[w])
                if k + 1 >= size:
                    u = state
                    while self.length[self.link[u]] >= size:
                        u = self.link[u]
                    ends.setdefault(u, {}).setdefault(size, set()).add(name)
        self.done: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.length)
        for u in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            own = tuple((size, frozenset(names)) for size, names in ends.get(u, {}).items())
            self.done[u] = own + self.done[self.link[u]]

    def step(self, state: int, matched: int, symbol: int) -> tuple[int, int]:
        """The state and length of the longest match after one more word."""
        while state and symbol not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        state = self.next[state].get(symbol, 0)
        return state, matched + 1 if state else 0

    def hits(self, document: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal hit runs as word ranges, end exclusive, and the items that have windows there."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        follow, done = self.next, self.done
        for k, symbol in enumerate(map(self.ids.get, document)):
            if symbol is None:
                state = matched = 0
                continue
            if symbol in follow[state]:
                state, matched = follow[state][symbol], matched + 1
            else:
                state, matched = self.step(state, matched, symbol)
            for size, names in done[state]:
                if size <= matched:
                    found |= names
                    start = k + 1 - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, k + 1))
        return spans, found


def benchmark_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[tuple[str, list[bytes]]]:
    """The items' ids as strings and their words; raises when the set is too large to broadcast."""
    rows = benchmark.select(column(item_id).cast("string").alias("id"), column(text).cast("binary").alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes; split it into sets of up to {MAX_ITEM_BYTES} and run each")
    return sorted((r.id or "", words(bytes(r.text))) for r in rows.collect())


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", window: int = 10, clean: bool = False) -> DataFrame:
    """Per document, the words that belong to an occurrence of ``window`` consecutive item words.

    An item of fewer words counts as a whole; one without words never occurs. ``found.spans`` are
    the maximal hit runs as byte ranges of the text, ``found.items`` the ids of the items with
    occurring windows, sorted as strings; items that share an id count once and a null id counts
    as the empty string. Null and empty texts have no words. Repeated rows each get their result.
    With ``clean``, ``found.clean`` is the text without the hit runs where there are any, else null.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(benchmark_items(benchmark), window))

    def make():
        items = automaton.value

        def scan(document: bytes | None) -> dict:
            own = words(document)
            spans, found = items.hits(own)
            at = [m.span() for m in _WORD.finditer(document.translate(_FOLD))] if spans else []
            places = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in spans]
            return {
                "n_words": len(own), "n_hit": sum(b - a for a, b in spans), "items": sorted(found), "spans": places,
                "clean": without_spans(document, places) if clean and spans else None,
            }

        return scan

    return annotate(docs, text, make, FOUND, keep)


def without_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text with the given byte ranges cut out."""
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : span["start"]])
        at = span["end"]
    return b"".join([*parts, text[at:]])


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    Hit runs are cut out; a document with more than ``max_coverage`` of its words hit goes as a whole.
    """
    found = contamination(docs, benchmark, docs.columns, text, window, clean=True)
    left = found.where(F.col("found.n_hit") <= max_coverage * F.col("found.n_words"))
    return with_text(left, docs.columns, text, F.col("found.clean").cast("string"))
