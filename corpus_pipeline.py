"""The corpus pipeline: from raw documents to packed training sequences.

Each stage applies one operator to all that its predecessor kept. Its result is written as Parquet
and read again for the next stage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.llm import contamination, packing, quality, secrets, simhash
from taxilens.llm.rows import stored
from taxilens.sources.tables import TableFolder

SEQUENCE_TOKENS = 2048


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike the prose of their language."""
    return quality.good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them."""
    return contamination.decontaminated(docs, TableFolder(spark, tables).table("benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.without_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    packed = packing.pack(packing.token_pieces(docs, ["doc_id"], SEQUENCE_TOKENS), SEQUENCE_TOKENS)
    return packed.select("row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", secret_redaction),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = TableFolder(spark, tables).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
