"""Runs of words that repeat with a period, found with suffix trees.

A run is a stretch of words in which every word equals the one a period before it. Each run holds a
root that is a longest Lyndon word under the order of the words or under the reverse order. Suffix
trees of a text and of its reversal, built online, answer how far two places agree to the right and to
the left, by the least depth on the tour between two leaves; from every Lyndon root the run then
extends in both directions at once.

A word in a run that repeats three times stands there at least three times. So a text is first cut at
words that occur less often, again and again, and trees are built only for stretches that are left.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from taxilens.llm.rows import annotate

#: Least words of a run, and how often its period fits into it at least.
RUN_WORDS, REPEATS = 24, 3

FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Parent, depth below the parent and first word's place of every node but the root, node 0.

    ``words`` ends with a value that occurs nowhere else. Nodes are added word by word; a leaf's edge
    reaches to the end. Leaves have a negative entry in the third list: minus 1 minus their suffix.
    """
    size, width = len(words), max(words) + 1
    starts, ends, links, child = [0], [0], [0], {}
    suffix = {}
    node = edge = length = waiting = 0
    for i, word in enumerate(words):
        last = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            key = node * width + words[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(starts)
                suffix[len(starts)] = i - waiting + 1
                starts.append(i), ends.append(size), links.append(0)
                if last:
                    links[last], last = node, 0
            else:
                reach = ends[below] - starts[below]
                if length >= reach:
                    node, edge, length = below, edge + reach, length - reach
                    continue
                begin = starts[below]
                if words[begin + length] == word:
                    if last:
                        links[last] = node
                    length += 1
                    break
                split = child[key] = len(starts)
                starts.append(begin), ends.append(begin + length), links.append(0)
                child[split * width + word] = split + 1
                suffix[split + 1] = i - waiting + 1
                starts.append(i), ends.append(size), links.append(0)
                starts[below] = begin + length
                child[split * width + words[begin + length]] = below
                if last:
                    links[last] = split
                last = split
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    nodes = np.fromiter(child.values(), np.int64, len(child))
    keys = np.fromiter(child.keys(), np.int64, len(child))
    widths = np.array(ends) - np.array(starts)
    leaf = np.full(len(starts), -1)
    leaf[list(suffix)] = list(suffix.values())
    return nodes, keys // width, keys % width, widths, leaf


class Suffixes:
    """The leaves of a suffix tree in order, and how far any two suffixes agree."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        nodes, parents, firsts, widths, leaf = self.tree = suffix_tree([*(words + 1).tolist(), 0])
        self.ranks, common = self._tour(firsts)
        # least depth between leaves that are up to 1, 2, 4, ... apart
        self.least = [common]
        while 2 << len(self.least) - 1 <= len(common):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk the tree, children by ``order``: the rank of each suffix, and the least depth met before its leaf."""
        nodes, parents, _, widths, leaf = self.tree
        own = np.lexsort((-order, parents))
        nodes, above = nodes[own], parents[own]
        firsts = np.searchsorted(above, np.arange(len(leaf) + 1)).tolist()
        nodes, widths, suffix = nodes.tolist(), widths.tolist(), leaf.tolist()
        depths = [0] * len(suffix)
        ranks, common, low = [0] * (self.size + 1), [], 0
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if depth >= 0:
                low = depth
            a, b = firsts[node], firsts[node + 1]
            if a == b:
                ranks[suffix[node]] = len(common)
                common.append(low)
                continue
            depth = depths[node]
            for below in nodes[a:b]:
                depths[below] = depth + widths[below]
                stack.append((below, depth))
            stack[-1] = (stack[-1][0], -1)  # the first child is met on the way down
        return np.array(ranks), np.array(common)

    def reversed_ranks(self) -> np.ndarray:
        """Ranks under the reverse order of the words; the end still comes before all of them."""
        firsts = self.tree[2]
        return self._tour(np.where(firsts > 0, -firsts, firsts.min() - firsts.max() - 1))[0]

    def agree(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Words that the suffixes from two different places have in common."""
        a, b = self.ranks[one], self.ranks[other]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((last - first).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][first[at]], self.least[k][last[at] - (1 << k)])
        return found


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix the next one that is smaller; the end is smaller than all."""
    found, waiting = [0] * len(ranks), []
    for i, rank in enumerate(ranks.tolist()):
        while waiting and waiting[-1][1] > rank:
            found[waiting.pop()[0]] = i
        waiting.append((i, rank))
    return np.array(found)


def _stretch_runs(words: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """(start, length, period) of every run in a stretch, by start and period."""
    forward, backward, size = Suffixes(words), Suffixes(words[::-1]), len(words)
    places = np.arange(size)
    found = []
    for ranks in (forward.ranks, forward.reversed_ranks()):
        period = _next_smaller(ranks)[:size] - places
        other = places + period
        right, left = np.zeros(size, np.int64), np.zeros(size, np.int64)
        inner = other < size
        right[inner] = forward.agree(places[inner], other[inner])
        # the word before a place is as far from the end of the reversal
        before = places > 0
        left[before] = backward.agree(size - places[before], size - other[before])
        found.append(np.stack([places - left, period + left + right, period], axis=1))
    runs = np.concatenate(found)
    return np.unique(runs[(runs[:, 1] >= least) & (runs[:, 1] >= repeats * runs[:, 2])], axis=0)


def _stretches(words: np.ndarray, least: int, repeats: int):
    """Start and words of the stretches in which every word occurs often enough for a run."""
    waiting = [(0, words)]
    while waiting:
        start, own = waiting.pop()
        if len(own) < least:
            continue
        values, own = np.unique(own, return_inverse=True)
        rare = np.bincount(own)[own] < repeats
        if not rare.any():
            yield start, own
            continue
        cuts = np.concatenate([[-1], np.flatnonzero(rare), [len(own)]])
        for k in np.flatnonzero(np.diff(cuts) > least).tolist():
            waiting.append((start + int(cuts[k]) + 1, own[cuts[k] + 1 : cuts[k + 1]]))


def word_runs(words: np.ndarray, least: int = RUN_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """(start, length, period) of every run of numbered words, by start, then period."""
    found = [_stretch_runs(own, least, repeats) + [start, 0, 0] for start, own in _stretches(words, least, repeats)]
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, keep: list[str], text: str = "text", least: int = RUN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Per document, ``row`` and ``found``: the runs of its words, and its text with each run cut to one period.

    Words are what stands between blanks, tabs and line ends. A run has at least ``least`` words and
    ``repeats`` periods (three or more), its smallest period counts, and no neighbouring word continues it. ``n_words``
    counts all words; ``collapsed`` joins the words that no run repeats by single blanks. Null and
    empty texts have no words and no runs, repeated rows repeat, an empty table gives an empty one. A
    text of any length is searched as a whole, with some 500 bytes of memory for each word of its
    longest repetitive stretch.
    """

    def scan(document: bytes | None) -> dict:
        words = (document or b"").split()
        numbers = defaultdict(count().__next__)
        own = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        runs = word_runs(own, least, repeats)
        if len(runs):
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
            np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
        listed = [{"start": a, "length": b, "period": c} for a, b, c in runs.tolist()]
        return {"n_words": len(own), "runs": listed, "collapsed": b" ".join(words).decode("utf-8", "replace")}

    return annotate(docs, text, lambda: scan, FOUND, keep)
