"""Corpus jobs over the stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    alignment, bpe, html_text, mixing, neighbours, packing, secret_scan, simhash, topk, toxicity, url_filter,
)
from tillstream.sources.tables import read_table


#: Hosts and paths with a known verdict; every other URL is judged by its likeness to these.
URL_RULES = [
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def default_ranks() -> bytes:
    """The rank file that the environment's tokenizer folder holds."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its fingerprint and the smallest id of its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    grouped = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2, keep=["doc_id"])
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated so that each source's share follows the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token rows of 2,048 ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), default_ranks())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others of largest quantised inner product."""
    rows = read_table(spark, data_dir, "embeddings")
    return topk.top_inner_products(rows, rows.where("vec_id % 50 = 0"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's URL with the rule or model verdict on it."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, keep=["page_id"])


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and digests of the secrets in each document."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    formed = F.filter("secrets", lambda s: s["kind"] != "opaque")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(formed).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, its five nearest others by cosine, from the posting-list index."""
    rows = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length in code points."""
    texts = html_text.extract_main_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Severity model fitted on the labelled documents."""
    return toxicity.fit_severity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), grade_col="toxic"
    )


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its expected severity of abuse and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    graded = docs.select("doc_id", toxicity.severity("text", severity_model(spark, data_dir)).alias("s"))
    return graded.select("doc_id", "s.severity", "s.toxic")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    ranks = default_ranks()
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode_text("text", ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids("ids", ranks), 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how well the corpus supports their links."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligned = alignment.align_texts(
        read_table(spark, data_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (folder / "piece_bpe_32k.model").read_bytes(), keep=["doc_id"],
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    supported = alignment.link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return supported.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
