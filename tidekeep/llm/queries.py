"""Whole-table jobs of the text operators, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.dataset import table
from . import (
    byte_bpe, chat, edit_prints, language, packing, page_text, personal_data, simhash, target_sample, top_scores, toxicity,
    word_bpe, word_runs,
)
from .columns import fold, ref


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_length(name: str) -> Column:
    """Characters of a text as a long."""
    return F.length(ref(name)).cast("long")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_scores.top_scores(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of the training."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of the training."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    network = language.fit(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def _listed(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches counted by kind, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit(docs)).select("doc_id", "spans")
    base = F.filter("spans", lambda s: ~s["added"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in personal_data.KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens, with a checksum of each piece."""
    pieces = packing.packed(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What every conversation says once it is formatted and read back."""
    file = tokenizer_path("byte_bpe_50k.json")
    return chat.digests(chat.formatted(turns, file), file)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited_text`` and their likeness, also to ``next_text``."""
    names = {"text": "fingerprint", "edited_text": "edited_fingerprint", "next_text": "next_fingerprint"}
    prints = edit_prints.with_fingerprints(
        docs.withColumn("n_chars", text_length("text")).withColumn("edited_sha256", F.sha2("edited_text", 256)), names)
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        edit_prints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        edit_prints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's word-level encoding, and of its decoded text."""
    docs = word_bpe.with_token_digests(table(spark, data_dir, "documents").select("doc_id", "text"),
                                       tokenizer_path("word_bpe_49k.json"))
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = page_text.with_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", text_length("text").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every text, its longest one, and digests of all runs and of the collapsed text."""
    found = word_runs.with_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.shorter")).alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level encoding, and of its decoded bytes."""
    docs = byte_bpe.with_token_digests(table(spark, data_dir, "documents").select("doc_id", "text"),
                                       tokenizer_path("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much they read like the benchmark's texts."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ranked = target_sample.with_sample_rank(docs, table(spark, data_dir, "benchmark"), share=0.05, least_words=20, seed=42)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
