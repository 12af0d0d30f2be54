"""The corpus operators on the tables of a folder, with production parameters.

Each job takes ``(spark, base_dir)``, reads a whole table and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm import (
    alignment,
    exact_dedup,
    html_text,
    language,
    mixing,
    packing,
    personal_data,
    quality,
    secrets,
    sharding,
    similar,
    simhash,
    spans,
)
from wellspark.llm.rows import numbered


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(_table(spark, base_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge(docs).select(*columns)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which one of its equals stays."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text").withColumn("row_id", F.monotonically_increasing_id())
    return exact_dedup.find_copies(docs).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", F.col("digest").alias("text_sha256")
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of similar documents and its number of links."""
    rows = numbered(_table(spark, base_dir, "documents").select("doc_id", "text")).select("row_id", "document.*")
    return similar.join_similar(rows).select("doc_id", "class_id", "n_links", "stays")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of the training mixture, one row per epoch, with their tree path."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    rows = numbered(docs).select("row_id", "document.*")
    picked = mixing.choose(rows)
    return picked.join(rows.select("row_id", "doc_id"), "row_id").select("doc_id", "epoch", "domain", "lang", "source", "tokens")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, base_dir, "pages"))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per kind and a digest of the patterns' spans, and all spans written out."""
    return found.select(
        "doc_id", *[spans.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans.written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        spans.written(F.concat("base", "added")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return _span_report(personal_data.find_personal_data(_table(spark, base_dir, "documents")), personal_data.KINDS)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    return _span_report(secrets.find_secrets(_table(spark, base_dir, "documents")), ["assign", "access", "hex"])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(*language.labelled_sample(docs.where(~held_out), language.LanguageRules()))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def fingerprint_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component that near ones connect."""
    return simhash.link_similar(_table(spark, base_dir, "documents"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document."""
    return alignment.align_tokens(_table(spark, base_dir, "documents"))
