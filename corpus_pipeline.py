"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on every document the
stage before it kept.  Its result is written as Parquet and read again as the
next stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidekeep.llm import language, packing, personal_data, queries, simhash, toxicity
from tidekeep.plans.dataset import table
from tidekeep.sources import fs

#: documents whose language is less certain than this are rejected
LEAST_LANGUAGE_SCORE = 0.3
#: documents at least this likely to be toxic are rejected
LEAST_TOXIC_SCORE = 0.7


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a recognisable language and sets ``lang`` of the others."""
    found = language.with_language(docs, language.fit(docs))
    kept = found.where((found.lang_pred != language.UNKNOWN) & (found.score >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", kept.lang_pred).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that read like the ones labelled toxic."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels"))
    return toxicity.with_score(docs, model).where(f"score < {LEAST_TOXIC_SCORE}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    return personal_data.redacted(docs, personal_data.fit(docs)).withColumn("n_chars", queries.text_length("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1,024."""
    return packing.packed(docs, queries.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a data set folder."""
    docs = table(spark, data_dir, "documents")
    folder = fs.new_work_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
