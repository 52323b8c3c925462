"""Quality rules from tokeniser fertility.

A public vocabulary spends few tokens on the prose it knows and many on noise. For every text three
figures are taken: characters per token, the share of byte-fallback tokens and the entropy of its
tokens relative to the most that its length allows. A text is rejected when a figure leaves the
band of its language. The bands follow from the quartiles of all distinct texts of that language, so
they adapt to each language, hold at every corpus size and do not close around a text with many copies.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import annotate, column, stored
from taxilens.llm.vocabulary import vocabulary_file, word_encoder

VOCABULARY = "piece_bpe_32k.model"
FEWEST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
_SYMBOLS = b"#*$%&|<>"

#: How far past the quartiles a band reaches, in interquartile ranges.
BAND_REACH = 4.0
#: Least half-width of a band, for languages whose texts hardly differ.
LEAST_REACH = {"chars_per_token": 0.08, "byte_share": 0.05, "token_entropy": 0.1}
#: Characters per token is a mean over the words: its band is a common outlier fence, widened by three
#: standard errors of the text's own length (a single word scatters by about 0.4).
MEAN_REACH, MEAN_ERROR = 1.5, 1.2

#: Languages up to which their bands are sent to every executor, so that no text is shuffled.
MOST_BROADCAST = 10_000

FOUND = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, chars_per_token double, byte_share double, token_entropy double, text_hash bigint"
)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a ``window``-word sequence found twice or more, the first one included."""
    if len(words) <= window:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - window + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + own[k : k + n]
        mixed ^= mixed >> np.uint64(29)
    order = np.sort(mixed)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(mixed, again))
    cover = np.zeros(len(words) + 1, np.int32)
    cover[starts] += 1
    cover[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(cover)[:-1]))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def token_figures(ids: np.ndarray, chars: int, fallback: np.ndarray) -> dict:
    """Characters per token, byte-fallback share and relative entropy; null without tokens."""
    if not len(ids):
        return {"n_tokens": 0, "chars_per_token": None, "byte_share": None, "token_entropy": None}
    counts = np.bincount(ids, minlength=len(fallback))
    own = counts[counts > 0] / len(ids)
    most = np.log2(min(len(ids), len(fallback)))
    return {
        "n_tokens": len(ids), "chars_per_token": chars / len(ids), "byte_share": float(counts[fallback].sum() / len(ids)),
        "token_entropy": float(-(own * np.log2(own)).sum() / most) if most else 1.0,
    }


def quality_figures(docs: DataFrame, keep: list[str], text: str = "text", folder: str | None = None) -> DataFrame:
    """Counts and token figures of each whole text; a null text has no words."""
    path = vocabulary_file(VOCABULARY, folder)

    def make():
        encode, byte_ids = word_encoder(path)
        fallback = np.zeros(max(byte_ids, default=0) + 1, bool)
        fallback[list(byte_ids)] = True

        def scan(document: bytes | None) -> dict:
            document = document or b""
            words = document.split()
            chars = len(b"".join(words).decode("utf-8", "replace"))
            ids = np.frombuffer(encode(words), "<u4")
            size = max(len(fallback), int(ids.max(initial=0)) + 1)
            return {
                "n_words": len(words), "word_chars": chars, "n_symbols": len(document) - len(document.translate(None, _SYMBOLS)),
                "n_dup_lines": repeated_lines(document), "n_repeat_words": repeated_words(words),
                "text_hash": xxhash.xxh64_intdigest(document) - (1 << 63),
            } | token_figures(ids, chars, np.pad(fallback, (0, size - len(fallback))))

        return scan

    return annotate(docs, text, make, FOUND, keep)


def quality(docs: DataFrame, keep: list[str], text: str = "text", group: str = "lang", folder: str | None = None, reach: float = BAND_REACH) -> DataFrame:
    """``row``, ``found`` and the verdicts ``base_failed`` and ``kept`` for every document.

    A text fails the base rules with fewer than 20 words, or when over 30 % of its words lie in
    repeated 8-word sequences. Others are kept while their figures lie inside the bands of their
    ``group``, the language; null is a group of its own. Figures are computed once and stored; only
    the quartiles of each language, one row per language, join back to them.
    """
    named = keep if group in keep else [*keep, group]
    figures = stored(quality_figures(docs, named, text, folder), "quality")
    base_failed = (F.col("found.n_words") < FEWEST_WORDS) | (100 * F.col("found.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("found.n_words"))
    figures = figures.select("row", "found", base_failed.alias("base_failed"), F.coalesce(F.col("row").getField(group).cast("string"), F.lit("")).alias("band"))
    quartiles = [F.percentile_approx(f"found.{x}", [0.25, 0.75], 1000).alias(x) for x in LEAST_REACH]
    distinct = figures.where("not base_failed").groupBy("band", "found.text_hash").agg(F.first("found").alias("found"))
    bands = distinct.groupBy("band").agg(*quartiles)
    bands = stored(bands.select("band", F.struct(*LEAST_REACH).alias("quartiles")), "quality")
    few = bands.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    joined = figures.join(F.broadcast(bands) if few else bands, "band", "left")

    def inside(name: str, low: bool, high: bool):
        own, q1, q3 = F.col(f"found.{name}"), F.col(f"quartiles.{name}")[0], F.col(f"quartiles.{name}")[1]
        if name == "chars_per_token":
            width = F.greatest(MEAN_REACH * (q3 - q1), F.lit(LEAST_REACH[name])) + MEAN_ERROR / F.sqrt(F.greatest("found.n_words", F.lit(1)))
        else:
            width = F.greatest(reach * (q3 - q1), F.lit(LEAST_REACH[name]))
        return (own >= q1 - width if low else F.lit(True)) & (own <= q3 + width if high else F.lit(True))

    fits = inside("chars_per_token", True, True) & inside("byte_share", False, True) & inside("token_entropy", True, False)
    return joined.select("row", "found", "base_failed", (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"))


def good_documents(docs: DataFrame, text: str = "text", group: str = "lang", folder: str | None = None) -> DataFrame:
    """The documents that the quality rules keep, in their own columns."""
    return quality(docs, docs.columns, text, group, folder).where("kept").select("row.*")
