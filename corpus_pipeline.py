"""From raw documents to token ids in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; what it
returns is written as Parquet and read again as the next stage's ``docs``. All
stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, mixing, queries, secret_scan, simhash, toxicity
from tillstream.llm.shared import stored
from tillstream.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without abusive language."""
    model = queries.severity_model(spark, data_dir)
    return docs.where(~toxicity.severity(docs["text"], model)["toxic"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts masked and ``n_chars`` of changed texts updated."""
    found = secret_scan.find_secrets(docs)
    changed = F.size("secrets") > 0
    masked = found.withColumn("text", secret_scan.mask_secrets("text", "secrets"))
    return masked.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source's share follows the square root of its size."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text as binary (four little-endian bytes an id), with the text's own columns."""
    encoded = docs.select("doc_id", "source", "lang", bpe.encode_text("text", queries.default_ranks()).alias("ids"))
    return encoded.withColumn("n_tokens", bpe.token_count("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mixing", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``; intermediate tables lie in the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
