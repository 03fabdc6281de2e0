"""Cleaning a corpus for training: one stage after the other over the documents table.

Each stage takes (spark, docs, folder of corpus tables) and returns a
DataFrame. Its result is written as Parquet and read again as the next
stage's input, so every stage starts from stored rows.

1. ``language``: documents without any letter of a known language go.
2. ``near_duplicates``: of each group of near duplicates, one document stays.
3. ``benchmark``: documents that hold a benchmark passage go.
4. ``secrets``: secret strings are masked in the texts.
5. ``pieces``: texts become token ids with their places in the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import decontaminate, language, pieces, secret_spans, simhash
from spendlake.llm.jobs import FINGERPRINT_BITS, SHINGLE_WORDS, tokenizer_model
from spendlake.llm.storage import documents, stored
from spendlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that have a language; an undetermined one is rejected.

    So is one without any letter of the learned texts: it is in another script.
    Where no language could be learned, every document with a letter stays.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    same_script = F.lower("text").rlike(f"[{model.letters}]") if model.letters else F.lit(False)
    found = language.with_language(docs.where(same_script), model, "_language")
    return found.where(found["_language.lang_pred"] != language.UNKNOWN).drop("_language")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS, FINGERPRINT_BITS).select(docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark table."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in the texts."""
    weights = secret_spans.learn_pair_weights(secret_spans.labelled_strings(docs))
    return secret_spans.redact_secrets(docs, weights)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the texts, with the bytes that each piece stands for."""
    return pieces.encode_documents(docs, tokenizer_model())


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("secrets", secrets),
    ("pieces", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
