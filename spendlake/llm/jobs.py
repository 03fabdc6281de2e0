"""Corpus jobs: each takes a session and the folder of corpus tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import collocations, decontaminate, language, licenses, nearest, pieces, repeats, secret_spans, sharding, simhash, warc
from spendlake.llm.storage import documents
from spendlake.sources.tables import read_table

SHINGLE_WORDS, FINGERPRINT_BITS = 4, 4
SHARDS = 40


def tokenizer_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(documents(spark, folder), SHINGLE_WORDS, FINGERPRINT_BITS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and where it stands."""
    return decontaminate.find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return pieces.encoding_digests(documents(spark, folder), tokenizer_model())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training."""
    docs = documents(spark, folder)
    predicted = language.with_language(docs, language.learn_languages(docs))
    return predicted.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "language.*")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the fixed patterns, and all spans."""
    docs = documents(spark, folder)
    return secret_spans.span_digests(docs, secret_spans.learn_pair_weights(secret_spans.labelled_strings(docs)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back from them."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), warc.archive_folder(spark))
    return warc.read_archives(archives, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts and equal mixtures of sources."""
    dealt = sharding.mixed_shards(documents(spark, folder), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that names a licence, with its family."""
    docs = documents(spark, folder)
    return licenses.license_notices(docs, licenses.train(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold, as counts and a digest."""
    kept = repeats.without_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, folder))
