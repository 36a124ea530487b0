"""The text operators applied to a folder of tables: ``(spark, folder)`` to a
DataFrame with one row per document or conversation."""

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import bpe, contamination, licences, neighbours, pseudonyms, ranking, records, sharding, simhash, toxicity
from starlayer.llm.texts import read_table
from starlayer.session import scratch_path

SHARDS = 40
END_ID = 2
RECORD_FILE_ROWS = 10_000
SHINGLE_WORDS, RADIUS_BITS = 3, 3


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret under which pseudonyms are made, from ``PSEUDONYM_KEY``. Where
    none is set, one is drawn: pseudonyms then link the documents of this run only."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    return licences.scan_licences(read_table(spark, folder, "documents")).select("doc_id", "licence.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), pseudonym_key())


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file()).select("doc_id", "encoded.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        (toxicity.fold_of(F.col("doc_id")) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, RADIUS_BITS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    target = scratch_path(spark, "token-records")
    files = max(1, -(-docs.count() // RECORD_FILE_ROWS))
    written = records.write_token_records(docs, target, tokenizer_file(), END_ID, files)
    return records.read_token_records(written, target)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return ranking.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
