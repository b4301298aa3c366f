"""Predefined corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). When an operator outputs texts or token ids, the job reports their checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length, lit

from quayload.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
    warc,
)
from quayload.llm.frames import repartition_small_input
from quayload.llm.labels import QUALITY, TOXICITY
from quayload.llm.token_store import TokenStore
from quayload.llm.tokens import WORD_CACHE_SIZE, Encoding
from quayload.session import new_work_folder
from quayload.sources.tables import read_table

NUM_SHARDS = 24
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def latent_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains verbatim or paraphrased benchmark items, along with its best match."""
    docs = _read_documents(spark, data_dir)
    return decontamination.summarize_matches(
        docs,
        decontamination.find_matches(docs, read_table(spark, data_dir, "benchmark")),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license declarations in all documents, with their positions and differences from the standard text."""
    return licenses.scan(_read_documents(spark, data_dir))


def weak_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality with weak supervision, estimating the rules' accuracies from their agreement."""
    return quality_rules.assess_quality(_read_documents(spark, data_dir)).drop("votes")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with balanced row counts, stratified by source."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def dart_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.find_duplicate_clusters(_read_documents(spark, data_dir))


def token_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Parquet in document id order and return per-document checksums from the written files."""
    encoding = Encoding.load(spark, TOKENIZER_FILE, end_id=2, by_word=True)
    docs = read_table(spark, data_dir, "documents")
    return TokenStore.write(
        docs, new_work_folder(spark, "tokens"), encoding
    ).checksums()


def rule_ensemble_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a sparse rule ensemble trained on all but the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = QUALITY.training_labels(read_table(spark, data_dir, "labels"))
    return QUALITY.report(quality_classifier.train(docs, labels).score(docs))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to Zstandard WARC with revisit records for duplicate payloads, then read back and summarize each."""
    manifest = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_work_folder(spark, "warc")
    )
    return warc.describe_pages(warc.read_archives(manifest))


def minimum_slack_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' token ids into as few training sequences as possible."""
    return packing_report(_read_documents(spark, data_dir))


def ngram_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a character n-gram model trained on all but the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = TOXICITY.training_labels(read_table(spark, data_dir, "labels"))
    return TOXICITY.report(toxicity.train(docs, labels).score(docs))


def packing_report(
    docs: DataFrame, word_cache_size: int = WORD_CACHE_SIZE
) -> DataFrame:
    """Pack ``docs`` and return each chunk's sequence and offset, with a checksum in place of its token ids."""
    spark = docs.sparkSession
    encoding = Encoding.load(
        spark, TOKENIZER_FILE, end_id=0, by_word=True, remembered_words=word_cache_size
    )
    chunks = packing.tokenize_and_chunk(docs, encoding, SEQUENCE_LENGTH)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))
