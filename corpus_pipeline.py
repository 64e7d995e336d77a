"""Turn raw documents into training sequences, one stage after the other.

Toxic documents go, one document of each group of near duplicates stays, credentials
are masked, sources are mixed to their target weights, and what remains is packed.
Every stage but the last returns the columns of the documents.  A stage's result is
written to the session's shared folder and read again, so a lost executor costs one
stage's tasks and no stage runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import queries, secrets, simhash, toxicity
from gridlake.llm.columns import with_columns_apart
from gridlake.session import scratch_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")  # those that the stages read; others pass through


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic; it learns from the labelled ones among them."""
    labels = queries.table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")

    def clean(rows: DataFrame) -> DataFrame:
        return toxicity.add_toxicity(rows, labels, queries.TOXIC_TRAINING_ROWS, rows.columns).where(F.col("toxicity") < queries.TOXIC_FROM)

    return with_columns_apart(docs, COLUMNS, clean)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; rows with one id stay together."""
    groups = simhash.near_duplicates(docs, queries.SIMHASH_WORDS, queries.SIMHASH_BITS)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and their lengths adjusted."""
    masked = with_columns_apart(docs, COLUMNS, secrets.mask_secrets)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights, some more than once."""
    return with_columns_apart(docs, COLUMNS, queries.mix_documents)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their tokens and places in training sequences."""
    return queries.pack_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = scratch_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
