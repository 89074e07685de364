"""Ready-made jobs over a folder of tables, ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import (decontamination, length_histogram, mixing, packing, quality_model, quality_rules, secrets, simhash,
                         token_alignment, toxicity, warc)
from logtide.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file(), 1024, end_id=2)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts, a digest of the basic kinds' spans, and all spans."""
    found = secrets.secret_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(F.col("row.doc_id").alias("doc_id"), *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in basic],
                        F.sha2(secrets.spans_text(of(*basic)), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's text and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    rows = quality_rules.judged(docs, _table(spark, tables_dir, "labels"), carry=("doc_id",))
    return rows.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def context_limit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and documents that survive whole or cut at every context limit."""
    return length_histogram.context_limits(_table(spark, tables_dir, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain to at least four fifths."""
    return decontamination.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
                                           shingle_words=5, threshold=0.8)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, held = _table(spark, tables_dir, "documents").select("doc_id", "text"), _held_out(5, 0)
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").filter(~held))
    return toxicity.score(docs, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, held = _table(spark, tables_dir, "documents").select("doc_id", "text"), _held_out(4, 2)
    weights = quality_model.fit(docs, _table(spark, tables_dir, "labels").filter(~held))
    return quality_model.score(docs, weights).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then report what the archives hold for each."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), scratch_path(spark, "warc"))
    return warc.read_archives(spark, archives).select(
        F.col("id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"), "record_type", "refers_to")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix half as large again as the corpus takes of every document, with sources weighted 5, 2 and 1 in turn."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, max_repeats=2)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model line up in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.aligned(_table(spark, tables_dir, "documents"), tokenizer_file(), pieces)
