"""Document fingerprints by spot signatures.

A spot is the chain of the next two content words after a common word such as
"the".  Common words are spread evenly through running text.  Tables and lists
have few, so where many words follow each other without a common one, every two
neighbours are a spot, and no long part of a text is without any.  The set of hashed spots is
the fingerprint, and the Jaccard similarity of two sets is the likeness of two
texts.  Sets whose sizes differ too much cannot be alike and are not compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and a to in is that it was for on are with as be at by this from or an "
    "der die das und ist zu den von mit sich des auf für im dem nicht ein eine als auch "
    "le la les et est un une du que qui dans pour pas sur au avec ce il sont ou "
    "el los las y es en no una por con para su al lo como más pero sus del se"
).split()

#: So many content words in a row are a stretch without common words.
STRETCH = 5


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def spots(text: Column) -> Column:
    """The sorted set of a text's hashed spots, as whole numbers under 2^32.

    Words are runs of letters and digits without regard to case.  The start of
    the text counts as a common word.  In a stretch of STRETCH content words or
    more, each word and the next are a spot.  A text of common words only, or without
    letters and digits, has one spot, the hash of the whole text; a null or
    empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), F.lit(" "))
    marked = F.concat(F.lit("\x01"), F.regexp_replace(plain, f" (?:{'|'.join(dict.fromkeys(COMMON_WORDS))})(?= )", "\x01"))
    whole = F.array(F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF)))

    def chains(marked: Column) -> Column:
        after = F.regexp_extract_all(marked, F.lit("\x01 (?=([^ \x01]+(?:[ \x01]+[^ \x01]+)?))"), F.lit(1))
        stretches = F.regexp_extract_all(marked, F.lit(f"(?: [^ \x01]+){{{STRETCH},}}+"), F.lit(0))
        pairs = F.transform(stretches, lambda x: F.regexp_extract_all(x, F.lit(" (?=([^ ]+ [^ ]+))"), F.lit(1)))
        return F.transform(F.concat(after, F.flatten(pairs)), lambda x: F.xxhash64(F.translate(x, "\x01", "")).bitwiseAND(F.lit(0xFFFFFFFF)))

    found = _once(_once(marked, chains), lambda x: F.when(F.size(x) > 0, F.array_sort(F.array_distinct(x))).otherwise(whole))
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(found)


def fingerprint(found: Column) -> Column:
    """A set of spots as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of spots; 0 where their sizes alone hold it under ``at_least``.

    Two empty sets are equal, so their likeness is 1.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < at_least * large, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def alike(docs: DataFrame, key: str = "doc_id", text: str = "text", at_least: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints with a likeness of ``at_least`` or more, as ``a``, ``b`` and ``likeness``.

    Equal fingerprints count once, by their lowest key.  Sets are partitioned by
    length so that a pair lies in one partition or in two neighbours, and meet
    only if they share one of their few lowest spots, which a pair as alike as
    this must.  Rows with a null key and empty sets are left out.
    """
    sets = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), spots(F.col(text)).alias("spots"))
    sets = sets.groupBy("spots").agg(F.min("id").alias("id")).withColumn("n", F.size("spots")).where("n > 0")
    partition = F.floor(F.log(F.col("n").cast("double")) / -math.log(at_least) + 1e-9) if at_least < 1 else F.col("n")
    few = F.slice("spots", 1, (F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1).cast("int"))
    keyed = sets.withColumn("partition", partition).withColumn("low", F.explode(few))
    other = keyed.select(F.col("id").alias("b"), F.col("spots").alias("b_spots"), F.col("n").alias("b_n"), "low", F.explode(F.array(F.col("partition"), F.col("partition") - 1)).alias("partition"))
    near = keyed.join(other, ["partition", "low"]).where((F.col("n") < F.col("b_n")) | ((F.col("n") == F.col("b_n")) & (F.col("id") < F.col("b"))))
    # A pair meets at each low spot that both have; the lowest one counts.
    near = near.where((F.col("n") >= at_least * F.col("b_n") - 1e-9) & (F.col("low") == F.array_min(F.array_intersect("spots", "b_spots"))))
    return near.select(F.col("id").alias("a"), "b", likeness(F.col("spots"), F.col("b_spots"), at_least).alias("likeness")).where(F.col("likeness") >= at_least - 1e-9)
