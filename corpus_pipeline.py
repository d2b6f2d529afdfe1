"""A corpus pipeline: from raw documents to token ids, one table per stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage
before it kept, and returns a DataFrame.  All but the last return the columns of
``documents``.  ``sf_dir`` holds the tables that a stage needs besides, such as
the quality labels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.llm import bpe, mixing, passages, quality, similar
from fennec.llm.columns import free_name, labelled_sample, numbered, row_digest
from fennec.llm.queries import PREDICTED_FROM, TRAINING_ROWS, table
from fennec.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(labelled_sample(docs, table(spark, sf_dir, "labels"), "doc_id", "quality", TRAINING_ROWS))
    score = free_name(docs, "score")
    return quality.score(docs, model, column=score).where(F.col(score) >= PREDICTED_FROM).select(docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: that with the lowest id, or any if none has an id."""
    given, names = numbered(docs)
    keyed = given.withColumn("_row", F.struct(F.col(names["doc_id"]).isNull().alias("unnamed"), F.col(names["doc_id"]).alias("doc_id"), row_digest(given).alias("digest")))
    first = similar.near_duplicates(keyed, "_row", names["text"]).where("_row <=> group_id").select(F.col("_row.digest").alias("_digest")).distinct()
    kept = keyed.withColumn("_digest", F.col("_row.digest")).join(first, "_digest", "left_semi")
    return kept.dropDuplicates(["_digest"]).select(given.columns).toDF(*names)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has."""
    cleaned = passages.remove_repeated(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources meet their target weights."""
    return mixing.mix_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    encoded = bpe.encode(docs, bpe.read_ranks())
    return encoded.withColumn("n_tokens", F.size("tokens").cast("bigint"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_alike),
    ("passages", cut_passages),
    ("mix", mix_sources),
    ("encode", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's table is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
