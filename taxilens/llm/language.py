"""Language identification of mixed texts by expectation-maximisation.

Each language is a distribution over letter trigrams. A document is a mixture of languages: its
proportions are fitted by expectation-maximisation, first over all languages, then over smaller and
smaller sets; the set with the best penalised likelihood wins, and its largest share names the text.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import annotate, column, map_batches, stored

#: Trigrams are counted in so many hash buckets.
BUCKETS = 1 << 15
#: About so many distinct labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 2_000
#: Languages whose counts are sent to every task; those of more languages are joined by a shuffle.
BROADCAST_LANGUAGES = 100_000
#: Cost of one more language, in units of half the logarithm of the number of trigrams. Trigrams
#: overlap, so each counts for about a third of an independent observation.
PENALTY = 6.0
UNKNOWN = "und"

FOUND = "lang string, score double, shares array<struct<lang: string, share: double>>"


class _Letters:
    """Code point -> its lower-case letter, or 0 for anything else; built once per process."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            own = np.zeros(sys.maxunicode + 1, np.uint32)
            for c in range(sys.maxunicode + 1):
                if unicodedata.category(x := chr(c))[0] == "L":
                    own[c] = ord(low) if len(low := x.lower()) == 1 else c
            cls.table = own
        return cls.table


def trigram_counts(text: str) -> np.ndarray:
    """Occurrences of each trigram bucket; a trigram has a letter in its middle."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")
    letters = _Letters.get()[points]
    middle = letters[1:-1]
    mixed = (letters[:-2] * np.uint32(0x9E3779B1) + middle) * np.uint32(0x85EBCA77) + letters[2:]
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE3D)
    return np.bincount((mixed >> np.uint32(17))[middle > 0].astype(np.int64), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """``likelihoods``: one row per trigram bucket, one column per language."""

    languages: list[str]
    likelihoods: np.ndarray

    def _fit(self, own: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
        """Proportions of the given languages and the log-likelihood under them."""
        shares = np.full(own.shape[1], 1 / own.shape[1])
        total = counts.sum()
        for _ in range(rounds if own.shape[1] > 1 else 0):
            after = shares * ((counts / (own @ shares)) @ own) / total
            moved = np.abs(after - shares).max()
            shares = after
            if moved < 1e-3:
                break
        return shares, float(counts @ np.log(own @ shares))

    def mixture(self, text: str) -> dict[str, float]:
        """Language -> share, largest first; empty for a text without letters."""
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        if not len(seen) or not self.languages:
            return {}
        own, counts = self.likelihoods[seen], counts[seen].astype(float)
        cost = PENALTY * 0.5 * np.log(counts.sum() + 1)
        chosen = np.arange(len(self.languages))
        shares, fit = self._fit(own, counts)
        while len(chosen) > 1:
            fewer = np.delete(chosen, shares.argmin())
            new_shares, new_fit = self._fit(own[:, fewer], counts)
            if fit - new_fit > cost:
                break
            chosen, shares, fit = fewer, new_shares, new_fit
        return {self.languages[chosen[k]]: float(shares[k]) for k in np.argsort(-shares, kind="stable")}


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Trigram distributions of every language that labels a text.

    About ``texts_per_language`` distinct texts of each are taken by the hash of the text, or all if
    there are fewer; copies count once. Rows without a language or a text teach nothing. Texts outside the
    sample are not shuffled. The driver gets one count per language and bucket.
    """
    rows = labelled.select(column(lang).cast("string").alias("lang"), column(text).cast("string").alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = stored(rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages")
    if sizes.count() <= BROADCAST_LANGUAGES:
        sizes = F.broadcast(sizes)
    place = F.pmod("hash", F.lit(1_000_000_007)) / 1_000_000_007
    chosen = rows.join(sizes, "lang").where(place < texts_per_language / F.col("n")).groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text")

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[name] = totals.get(name, 0) + trigram_counts(own)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], ["lang", "bucket", "n"])

    counts = map_batches(chosen, run, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.5)
    at = {name: k for k, name in enumerate(names)}
    np.add.at(table, (counts.column("bucket").to_numpy(), [at[x] for x in counts.column("lang").to_pylist()]), counts.column("n").to_numpy())
    return LanguageModel(names, table / table.sum(axis=0))


def languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Per document: ``found.lang``, its share as ``found.score``, and all ``found.shares``.

    A null text, or one without letters, is ``und`` with a score of 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = sent.value

        def scan(document: bytes | None) -> dict:
            shares = own.mixture((document or b"").decode("utf-8", "replace"))
            lang, score = next(iter(shares.items()), (UNKNOWN, 0.0))
            return {"lang": lang, "score": min(1.0, score), "shares": [{"lang": k, "share": v} for k, v in shares.items()]}

        return scan

    return annotate(docs, text, make, FOUND, keep)
