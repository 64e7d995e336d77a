"""Queries that apply the operators to whole tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (
    exact_copies, exact_topk, filter_audit, graph_search, html_text, mixing, packing, phrases, repeated_text, secrets, sharding, simhash, toxicity,
)

SHARDS = 24
# Target mix: sources that are web crawls weigh a third of curated ones together.
CRAWLS = ("src0",)
MIX_WEIGHTS = {
    ("crawl",): 1.0, ("curated",): 3.0,
    **{(domain, language): weight for domain in ("crawl", "curated") for language, weight in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 1.5))},
}
MIX_SHARE = 0.9  # of all tokens
MIX_EPOCHS = 2
BYTES_PER_TOKEN = 4
VECTOR_SCALE = 64
QUERY_EVERY = 20
NEAREST = 20
TOXIC_TRAINING_ROWS = 3000
TOXIC_FROM = 0.7
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SIMHASH_WORDS = 4
SIMHASH_BITS = 4
PHRASE_WORDS = 3
PHRASE_COUNT = 10
PHRASE_COVERED = 50  # percent of a phrase's count
PHRASES = 2000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition, from the folder that TOKENIZER_DIR names unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def pack_tokens(docs: DataFrame) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, read_tokenizer(), END_ID)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every token of every document in a training sequence."""
    pieces = pack_tokens(table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context_length", "step_group",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread documents over shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(table(spark, folder, "documents").select("doc_id", "text"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints are linked by few differing bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the credentials in every document."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.col("base_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(secrets.STRONG)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_list(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.span_list(F.concat("base_spans", "linked_spans")).alias("spans"),
    )


def exact_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The highest integer scores of every twentieth vector against all others."""
    vectors = exact_topk.whole_vectors(table(spark, folder, "embeddings"), VECTOR_SCALE)
    return exact_topk.top_products(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEAREST)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others, by graph search."""
    vectors = graph_search.vectors_of(table(spark, folder, "embeddings"))
    return graph_search.nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEAREST)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the labelled ones."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(third != 1).select(F.col("doc_id").alias("id"), "toxic")
    scored = toxicity.add_toxicity(docs, labels, TOXIC_TRAINING_ROWS, ["doc_id"])
    return scored.select(
        "doc_id", (third == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed to the target weights of domains, languages and sources."""
    domain = F.when(F.col("source").isin(*CRAWLS), "crawl").otherwise("curated")
    levels = {"domain": domain, "language": F.col("lang"), "source": F.col("source")}
    tokens = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    return mixing.mix(docs, levels, tokens, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Choose documents so that domains, languages and sources have their target weights."""
    return mix_documents(table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).select("doc_id", "lang", "source", "epoch")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that earlier ones hold."""
    found = repeated_text.remove_repeats(table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from each language, for every order of the filters."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"), F.col("lang"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(table(spark, folder, "documents"), PHRASE_WORDS, PHRASE_COUNT, PHRASE_COVERED, PHRASES)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each one, of those that differ in white space alone."""
    return exact_copies.mark_copies(table(spark, folder, "documents"))
