"""Requests that one person made under different spellings of the name.

Two requests match if their credit scores are equal, they lie at most 30 days apart
and two edits at most turn one name into the other.  Comparing all pairs would grow
with the square of the table, so the work is narrowed twice:

1. Requests with one name and score form runs without a longer gap than 30 days.  A
   run hangs together by itself, and two runs are linked exactly if they come within
   30 days of each other, so only runs are compared.
2. A name is cut into three parts.  Two edits leave one part as it is, moved by two
   places at most, so a name need only be compared with names that have one of their
   parts at such a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.operators.components import components
from fennec.plans.underwriting import distinct_requests

WITHIN_DAYS, EDITS = 30, 2
_PARTS = EDITS + 1
#: The same in microseconds.
_PERIOD = WITHIN_DAYS * 86_400 * 1_000_000
#: Unicode's white space.
_BLANK = "[\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"


def plain_name(name: str) -> Column:
    """The name in lower case, with single spaces between its words and none around them."""
    return F.lower(F.trim(F.regexp_replace(name, _BLANK, " ")))


def request_runs(requests: DataFrame) -> DataFrame:
    """Each scored request with its ``run``: the lowest request_id among those of one name and score without a gap over 30 days."""
    same = Window.partitionBy("score", "name").orderBy("at", "request_id")
    given = distinct_requests(requests.select("request_id", "credit_score", "applicant_name", "submitted_at")).dropna()
    timed = given.select("request_id", F.col("credit_score").alias("score"), plain_name("applicant_name").alias("name"), F.unix_micros("submitted_at").alias("at"))
    gap = F.col("at") - F.lag("at").over(same) > _PERIOD
    numbered = timed.withColumn("_gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("_run", F.sum("_gap").over(same))
    return numbered.withColumn("run", F.min("request_id").over(Window.partitionBy("score", "name", "_run")))


#: Where a part of a name may stand in another: the letters that the name is shorter by, the places moved, and the part.
#: A part that stands ``moved`` places further had as many letters put in before it, and the rest of the difference
#: in length comes after it.
_OWN = [(0, 0, k) for k in range(_PARTS)]
_POSSIBLE = [
    (shorter, moved, k)
    for shorter in range(EDITS + 1)
    for moved in range(-EDITS, EDITS + 1)
    if abs(moved) + abs(shorter - moved) <= EDITS
    for k in range(_PARTS)
]


def _with_keys(runs: DataFrame, places: list[tuple[int, int, int]]) -> DataFrame:
    """Each run once per place that fits its name, with the ``key`` of the part found there.

    Places are rows, so that one short expression makes every key.
    """
    rows = F.array(*(F.struct(*(F.lit(x).alias(c) for c, x in zip(("_shorter", "_moved", "_part"), place, strict=True))) for place in places))
    size, k = F.length("name") - F.col("_shorter"), F.col("_part")
    start = F.floor(size * k / _PARTS).cast("int")
    n, at = F.floor(size * (k + 1) / _PARTS).cast("int") - start, start + F.col("_moved")
    fits = (size >= 0) & (at >= 0) & (at + n <= F.length("name"))
    key = F.xxhash64("score", "period", size, k, F.substring(F.col("name"), at + 1, n))
    return runs.select("*", F.inline(rows)).where(fits).withColumn("key", key)


def similar_runs(runs: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between runs of one score within 30 days whose names are at most two edits apart.

    ``runs`` has ``run``, ``score``, ``name`` and the times ``first`` and ``last`` in microseconds.  Keys
    include the period of 30 days: one side stands in its own periods, the other also in those next to them.
    """
    since, until = (F.floor(F.col(c) / _PERIOD) for c in ("first", "last"))
    held = _with_keys(runs.withColumn("period", F.explode(F.sequence(since - 1, until + 1))), _OWN)
    sought = _with_keys(runs.withColumn("period", F.explode(F.sequence(since, until))), _POSSIBLE)
    held = held.select("key", *(F.col(c).alias(f"_{c}") for c in ("run", "score", "name", "first", "last")))
    near = (F.col("first") - F.col("_last") <= _PERIOD) & (F.col("_first") - F.col("last") <= _PERIOD)
    # Keys are many times the runs, which Spark's estimate of their size leaves out, so they must not be broadcast.
    pairs = sought.join(held.hint("merge"), "key").where((F.col("run") != F.col("_run")) & (F.col("score") == F.col("_score")) & near)
    return pairs.where(F.levenshtein("name", "_name", EDITS) >= 0).select(F.col("run").alias("a"), F.col("_run").alias("b")).distinct()


def repeat_applicants(requests: DataFrame, runs: DataFrame, folder: str) -> DataFrame:
    """Every request with its applicant, named by the lowest request_id, and the applicant's number of requests.

    ``runs`` is what ``request_runs`` returns, best written as a table, as it is read three times; the
    rounds that connect runs are written to ``folder``.  Requests without a score, a time or a name stand alone.
    """
    named = runs.groupBy("run", "score", "name").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests"))
    joined = components(similar_runs(named), folder).select(F.col("node").alias("run"), "component")
    owners = named.select("run", "requests").join(joined, "run", "left").withColumn("applicant_id", F.coalesce("component", "run"))
    totals = owners.groupBy("applicant_id").agg(F.sum("requests").alias("requests"))
    owners = owners.select("run", "applicant_id").join(totals, "applicant_id")
    found = runs.select("request_id", "run").join(owners, "run").select("request_id", "applicant_id", "requests")
    alone = requests.select("request_id").distinct().join(runs.select("request_id"), "request_id", "left_anti")
    return found.unionByName(alone.select("request_id", F.col("request_id").alias("applicant_id"), F.lit(1).cast("bigint").alias("requests")))
