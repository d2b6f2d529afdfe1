"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source form one long stream, cut into blocks of equal length.
A source gets as many slots as its target needs, and each slot falls to a
random output shard, so a shard's counts per source are a multinomial draw
while the totals are exact.  A source's slots run through a pseudorandom
permutation of its blocks, again and again, and are joined to the blocks by
index.  Every step is a join, a sum or a hash, and repeats exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.columns import numbered, row_digest
from fennec.llm.offsets import running_sums

BLOCK_WORDS = 1024
SHARD_SLOTS = 8192
#: Slots that one row makes when slots are dealt out to tasks.
_SLOT_ROWS = 4096
_WORD = "[^\\x20\\x09-\\x0D]+"


def count_words(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target``, in words.

    Sources in code point order, null last, have the given weights in turn and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size; what is over goes to the others by weight until none is above.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(every) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int")))
    # In order of size to weight, the first source that stays under its limit sets the share per weight;
    # those after it would set a lower one.
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    shared = ranked.withColumn("share", (F.sum("source_size").over(whole) - full) / open_weight)
    shared = shared.withColumn("share", F.max(F.when(F.col("share") * F.col("weight") <= most * F.col("source_size"), F.col("share"))).over(whole))
    return shared.select("source", "source_size", F.least(most * F.col("source_size"), F.col("share") * F.col("weight")).alias("target"))


def draw_blocks(sized: DataFrame, targets: DataFrame, block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The parts of documents that fill the mix.

    ``sized`` has ``id``, ``source`` and ``size`` (words), with ids that tell
    documents apart; ``targets`` is from :func:`source_targets`.  Returns
    ``id``, ``source``, ``shard``, ``slot``, ``turn`` (how often the source had
    been used up before), ``first`` (word in the document) and ``n_words``.
    The last slot of a source takes only the words still missing, so each
    source meets its target to the word.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    streams = running_sums(sized.where("size > 0").select("id", "source", "size", name.alias("_source")), ["_source"], ["id"], {"_at": "size"})
    parts = streams.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_at") / block), F.floor((F.col("_at") + F.col("size") - 1) / block))))
    start = F.greatest("_at", F.col("_block") * block)
    parts = parts.select("id", "source", "_source", "_block", (start - F.col("_at")).alias("_first"), (start - F.col("_block") * block).alias("_from"), (F.least(F.col("_at") + F.col("size"), (F.col("_block") + 1) * block) - start).alias("_n"))

    blocks = parts.groupBy("_source", "_block").agg(F.sum("_n").alias("_words")).withColumn("_one", F.lit(1))
    permuted = running_sums(blocks, ["_source"], ["_block"], {"_index": "_one", "_before": "_words"}).select("_source", "_block", "_index", "_before")

    goals = targets.where("source_size > 0").select(name.alias("_source"), F.col("source_size").alias("_size"), F.round("target").cast("bigint").alias("_goal"))
    goals = goals.withColumn("_blocks", F.ceil(F.col("_size") / block)).withColumn("_turns", F.floor(F.col("_goal") / F.col("_size")))
    # The last turn may meet the one short block, so one slot more is made; slots without words go below.
    last = F.least("_blocks", F.ceil((F.col("_goal") - F.col("_turns") * F.col("_size")) / block) + 1)
    goals = goals.withColumn("_slots", F.col("_turns") * F.col("_blocks") + last)
    some = goals.withColumn("_some", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / _SLOT_ROWS)))).repartition("_source", "_some")
    slots = some.withColumn("slot", F.explode(F.sequence(F.col("_some") * _SLOT_ROWS, F.least("_slots", (F.col("_some") + 1) * _SLOT_ROWS) - 1)))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("_slots").over(Window.partitionBy()) / shard_slots))
    slots = slots.join(goals.select("_source", shards.alias("_shards")), "_source")
    slots = slots.select("_source", "slot", F.pmod(F.xxhash64("_source", "slot"), F.col("_shards")).alias("shard"), F.floor(F.col("slot") / F.col("_blocks")).alias("turn"), F.pmod("slot", "_blocks").alias("_index"), "_goal", "_size")

    taken = slots.join(permuted, ["_source", "_index"]).withColumn("_left", F.col("_goal") - F.col("turn") * F.col("_size") - F.col("_before")).where("_left > 0")
    found = taken.join(parts, ["_source", "_block"])
    return found.select("id", "source", "shard", "slot", "turn", F.col("_first").alias("first"), F.least("_n", F.col("_left") - F.col("_from")).alias("n_words")).where("n_words > 0")


def size_and_targets(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Every row's words, and every source's target.  The counts are written once, as all later steps read them.

    ``id`` tells all rows apart, also those with a null or repeated key, which
    is in ``key``: it holds the digest of the row and the number of its copy.
    """
    rows = docs.select(row_digest(docs).alias("row"), F.col(key).alias("key"), F.col(source).alias("source"), count_words(text).alias("size"))
    rows = rows.groupBy("row", "key", "source", "size").count().withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "count")))
    sized = rows.select(F.struct("row", "copy").alias("id"), "key", "source", "size").checkpoint()
    return sized, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    One row per document and turn in which the mix uses it; its text is cut to
    the words taken, with the white space after them.  A document without words
    adds nothing to a mix, so it is not in the result.  Rows with a null or
    repeated key are documents of their own.  ``n_chars``, if there, is counted
    anew.
    """
    given, names = numbered(docs)
    return _mix(given, names[key], names[text], names[source], names.get("n_chars")).toDF(*names)


def _mix(docs: DataFrame, key: str, text: str, source: str, n_chars: str | None) -> DataFrame:
    sized, targets = size_and_targets(docs, key, text, source)
    drawn = draw_blocks(sized, targets).groupBy("id", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "n_words"))).alias("_taken"))
    words = F.regexp_extract_all(F.col(text), F.lit(f"{_WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    # Copies of a row have the same text, so one of them serves the draws of all.
    texts = docs.withColumn("_row", row_digest(docs)).dropDuplicates(["_row"])
    joined = texts.join(drawn.withColumn("_row", F.col("id.row")).drop("id"), "_row").withColumn("_words", words)
    cut = F.array_join(F.flatten(F.transform("_taken", lambda x: F.slice("_words", (x["first"] + 1).cast("int"), x["n_words"].cast("int")))), "")
    mixed = joined.withColumn(text, cut)
    if n_chars:
        mixed = mixed.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return mixed.select(docs.columns)
