"""Each corpus operator over the tables of one data folder, with its production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betapanel.llm import (chat_format, decontaminate, language, mixing, near_duplicates, packing, search_index, shards, token_alignment,
                           token_files, toxicity, url_rules, vector_links)
from betapanel.sources.tables import stash

#: The id that ends each document in token files.
END_ID = 1
#: The id that ends each document in packed sequences.
PACKED_END_ID = 2
#: Host, path and verdict of the site rules for crawled pages.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Part of the documents that a row belongs to when some are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str) -> bytes:
    """One of the public tokenizers in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json() -> str:
    """The word tokenizer."""
    return tokenizer_file("word_bpe_49k.json").decode()


def token_folder(spark: SparkSession) -> str:
    """A new place for token files in the shared folder of the session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/tokens-{uuid.uuid4().hex}"


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what they hold."""
    path = token_folder(spark)
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_json(), path, END_ID)
    return token_files.token_file_index(spark, path)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-duplicate embeddings of equal label."""
    return vector_links.vector_links(table(spark, folder, "embeddings"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language; a quarter of the documents is never learned from."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.filter(_fold(4) != 2))
    return (language.identify_languages(docs, model)
            .select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back."""
    return chat_format.conversation_digests(chat_format.format_conversations(conversations))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 takes from every document."""
    return mixing.taken_words(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out to 16 shards of equal size in bytes."""
    return (shards.assign_shards(table(spark, folder, "documents"), 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def known_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn toxicity from; those of a fifth of the documents are kept for testing."""
    return table(spark, folder, "labels").filter(_fold(5) != 0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is never learned from."""
    docs = table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, known_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and list their pieces."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_json(), PACKED_END_ID, token_folder(spark))
    return pieces.select("doc_id", "start", F.col("length").cast("long").alias("length"),
                         packing.ids_crc32("ids", "id_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.col("offset").cast("long").alias("offset"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece tokenizer over all documents."""
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode(),
                                           tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stash(aligned.withColumns({"groups_sha256": digest, "row_id": F.monotonically_increasing_id()}).drop("groups"))
    return (token_alignment.link_strength(aligned, token_alignment.pair_counts(aligned))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    path = f"{token_folder(spark)}/index"
    search_index.write_index(table(spark, folder, "documents"), path)
    return search_index.search(spark, path, table(spark, folder, "benchmark"))
