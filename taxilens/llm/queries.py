"""Jobs over a folder of corpus tables: each takes a session and the folder and returns a DataFrame.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``, ``benchmark`` has ``item_id`` and
``text``. Every job covers all rows and whole texts, and returns one row per document unless it
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm import alignment, language, licences, packing, pieces, quality, runs, secrets, simhash, suffixes, wavelet
from taxilens.llm import contamination as contaminated
from taxilens.session import run_folder
from taxilens.sources.tables import TableFolder

#: Kinds of secrets whose spans are counted and checksummed on their own.
_STRONG = "'assign', 'access', 'hex'"


def _sha256(text):
    return F.sha2(text, 256)


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"


def fertility_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts, token figures, and whether each document is kept."""
    judged = quality.quality(TableFolder(spark, tables).table("documents"), ["doc_id", "lang"])
    return judged.select("row.doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words", "base_failed", "kept", "found.n_tokens", "found.chars_per_token", "found.byte_share", "found.token_entropy")


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    groups = simhash.simhash_groups(TableFolder(spark, tables).table("documents"), ["doc_id"])
    return groups.select("row.doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def token_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as wavelet-matrix shards and read each document's ids back from them."""
    path = run_folder(spark, "token-shards")
    wavelet.write_shards(TableFolder(spark, tables).table("documents"), path)
    return wavelet.read_documents(spark.read.parquet(path))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document, learned from three quarters of the labelled ones."""
    docs = TableFolder(spark, tables).table("documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    found = language.languages(docs.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document stands in sequences of at most 2,048 tokens."""
    capacity = 2048
    packed = packing.pack(packing.token_pieces(TableFolder(spark, tables).table("documents"), ["doc_id"], capacity), capacity)
    return packed.select("row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document belong to ten-word sequences of benchmark items."""
    found = contaminated.contamination(TableFolder(spark, tables).table("documents"), TableFolder(spark, tables).table("benchmark"), ["doc_id"])
    return found.select("row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"), _sha256(F.array_join("found.items", ",")).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts of the strong kinds, their checksum, and all spans."""
    found = secrets.secrets(TableFolder(spark, tables).table("documents"), ["doc_id"])
    counts = [F.expr(f"cast(size(filter(found.spans, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    strong = f"filter(found.spans, x -> x.kind in ({_STRONG}))"
    return found.select("row.doc_id", *counts, _sha256(F.expr(_listed(strong))).alias("base_sha256"), F.expr(_listed("found.spans")).alias("spans"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states and the sentences that state them."""
    return licences.licences(TableFolder(spark, tables).table("documents"), ["doc_id"]).select("row.doc_id", "found.*")


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that start elsewhere too."""
    found = suffixes.repeated_text(TableFolder(spark, tables).table("documents"), ["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256", "spans")


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """The SentencePiece ids of each document, as a checksum, and that of the text they give back."""
    found = pieces.encoded(TableFolder(spark, tables).table("documents"), ["doc_id"], give_back=True)
    return found.select("row.doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"), _sha256(F.array_join(F.col("found.ids").cast("array<string>"), ",")).alias("ids_sha256"), _sha256("found.text").alias("decoded_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of words per document: how many, the one with most periods, and checksums.

    Of runs with as many periods, the first counts, then the one with the shorter period.
    """
    found = runs.periodic_runs(docs, ["doc_id"])
    more = "x.length * y.period <=> y.length * x.period"
    before = "x.length * y.period > y.length * x.period or (x.length * y.period = y.length * x.period and (x.start, x.period) < (y.start, y.period))"
    top = F.expr(f"array_sort(found.runs, (x, y) -> case when {more} and x.start = y.start and x.period = y.period then 0 when {before} then -1 else 1 end)")
    found = found.select("row", "found", F.try_element_at(top, F.lit(1)).alias("top"))
    lines = F.expr("array_join(transform(found.runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), '')")
    return found.select(
        "row.doc_id", F.size("found.runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), _sha256(lines).alias("runs_sha256"), _sha256("found.collapsed").alias("collapsed_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document, and how usual its links are."""
    found = alignment.aligned(TableFolder(spark, tables).table("documents"), ["doc_id"], digest=True)
    rows = alignment.scored(found.select("row.doc_id", "found.n_a", "found.n_b", "found.n_groups", F.col("found.groups").alias("groups_sha256"), "found.links"))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
