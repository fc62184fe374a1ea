"""Prepare a text corpus for training: from raw documents to token files, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables labels
and benchmark, and works on what the stage before it kept. All but the last
return the columns of ``docs``. ``run`` stores each result as Parquet in the
shared folder that ``spark.checkpoint.dir`` names, so a lost executor costs no
more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from betapanel.llm import decontaminate, mixing, near_duplicates, queries, token_files, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, queries.known_labels(spark, folder)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents with a shingle similarity of 0.8 or more, one stays."""
    return near_duplicates.one_of_each_group(docs, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item go."""
    return decontaminate.without_passages(docs, queries.table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources take their share of the corpus by weight; texts repeat or shrink for it."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix into files and list what they hold."""
    path = queries.token_folder(spark)
    token_files.write_token_files(docs, queries.tokenizer_json(), path, queries.END_ID)
    return token_files.token_file_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = queries.table(spark, folder, "documents")
    base = queries.token_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/stage-{number}")
        docs = spark.read.parquet(f"{base}/stage-{number}")
    return docs
