"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes the documents its predecessor kept and returns a DataFrame,
which is written as Parquet and read again for the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import bpe, contamination, pseudonyms, queries, simhash, toxicity
from starlayer.llm.texts import read_table
from starlayer.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are likelier toxic than not."""
    scored = toxicity.score_toxicity(docs, read_table(spark, folder, "labels"))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.RADIUS_BITS)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, queries.pseudonym_key()).withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each text."""
    return bpe.encode_texts(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    base = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
