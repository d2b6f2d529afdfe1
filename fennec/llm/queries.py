"""Corpus jobs over the tables ``documents``, ``labels`` and ``pages``.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, applies one operator to every row of its table, and
returns one digest row per document or page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.llm import alignment, bpe, kd_shards, mixing, page_text, passages, quality, ranked_search, similar, simhash, spots, toxicity
from fennec.llm.columns import labelled_sample
from fennec.llm.offsets import running_sums
from fennec.session import shared_dir

#: Labelled rows that a classifier is fitted on, at most.
TRAINING_ROWS = 4000
PREDICTED_FROM = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, from the CRC of its key's decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality; the labels of fold 0 of 5 are held out of training."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit(labelled_sample(docs, labels.where(~held_out), "doc_id", "quality", TRAINING_ROWS))
    scored = quality.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity; the labels of fold 2 of 4 are held out of training.

    ``toxic`` is the verdict by the threshold of the document's language.  It comes
    from a fifth of the harmless labelled documents, none of them held out, which
    the model is not fitted on.
    """
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    known = labels.where(~held_out)
    share = known.agg(F.avg("toxic")).first()[0]
    unseen = (F.col("toxic") == 0) & (F.pmod(F.xxhash64(F.lit("threshold"), "doc_id"), F.lit(5)) == 0)
    model = toxicity.fit(labelled_sample(docs, known.where(~unseen), "doc_id", "toxic", TRAINING_ROWS), share)
    scored = toxicity.score(docs, model, keep=["doc_id", "lang"]).checkpoint()
    thresholds = toxicity.calibrate(scored.join(known.where(unseen).select("doc_id", F.col("toxic").alias("label")), "doc_id"))
    return toxicity.judge(scored, thresholds).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
        "threshold",
        "toxic",
    )


def near_duplicate_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return similar.near_duplicates(table(spark, base_dir, "documents"))


def words_in_line(text: str) -> Column:
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " "))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that earlier documents have."""
    cleaned = passages.remove_repeated(table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words_in_line("text").cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = bpe.read_ranks()
    decoded = bpe.decode(bpe.encode(table(spark, base_dir, "documents"), ranks, keep=["doc_id"]), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    sized, targets = mixing.size_and_targets(table(spark, base_dir, "documents"))
    taken = mixing.draw_blocks(sized, targets).groupBy("id").agg(F.sum("n_words").alias("taken"))
    joined = sized.join(taken, "id", "left").join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in one of eight shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base_dir, "documents").select(
        F.col("doc_id").alias("id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("group"),
        *(x.alias(name) for name, x in kd_shards.text_dimensions().items()),
    ).checkpoint()
    total = docs.agg(F.sum("size")).first()[0] or 0
    dimensions = ["length", "language"]
    docs = kd_shards.shared_position(docs, dimensions).checkpoint()
    placed = kd_shards.kd_shards(docs, dimensions, max(1, total / 8)).withColumn("_one", F.lit(1))
    return running_sums(placed, ["shard"], ["id"], {"slot": "_one"}).select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("group").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best; the index of all documents is written to the shared folder."""
    docs, folder = table(spark, base_dir, "documents"), f"{shared_dir(spark)}/search-{uuid.uuid4().hex}"
    corpus = ranked_search.corpus_size(docs)
    ranked_search.build_index(docs, corpus).write.options(**ranked_search.WRITE_OPTIONS).parquet(f"{folder}/index")
    return ranked_search.search(spark.read.parquet(f"{folder}/index"), table(spark, base_dir, "benchmark"), corpus, folder)


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents that close fingerprints connect."""
    found = simhash.near_copies(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in every document."""
    found = alignment.align_tokens(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def fingerprints(edited: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they are.

    ``edited`` has ``doc_id``, ``text``, ``edited`` and ``next_text``.
    """
    found = edited.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *(spots.spots(F.col(c)).alias(c) for c in ("text", "edited", "next_text")),
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        spots.fingerprint(F.col("text")).alias("fingerprint"),
        spots.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        spots.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        spots.likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )
