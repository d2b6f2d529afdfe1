"""Ranked search against a plain version that scores every document, on texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from fennec.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    held = [(key, Counter(terms(text)), len(terms(text))) for key, text, *_ in docs]
    n_docs, n_terms = sum(n > 0 for _, _, n in held), sum(n for _, _, n in held)
    holders = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for key, count, n in held:
            longer = 75 + 25 * n * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * longer)) for t in terms(text))
            if score > 0 and key is not None:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:most], 1)]
    return out


@pytest.mark.parametrize("block", [300, 1 << 20])
def test_search(spark, tmp_path, block):
    draw = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "ÉÉ", "éé", "x-y", "?", "日本"]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(draw.choice(words, n, p=weights / weights.sum())) for n in draw.integers(1, 80, 120)]
    texts += [texts[3]] * 40 + [None, "", "!!", "w59 " * 30_000]
    docs = [(int(k), t, "x") for k, t in zip(draw.permutation(len(texts)) * 7 - 50, texts, strict=True)]
    docs += [docs[3], (None, texts[3], "y")]
    items = [(i, " ".join(draw.choice(words, n))) for i, n in enumerate([1, 2, 5, 30, 200])] + [(9, None), (10, "unseen"), (11, "W1 w1 w1"), (None, texts[3]), (12, "the")]
    given = spark.createDataFrame(docs, "doc_id bigint, text string, terms string").repartition(3)
    corpus = ranked_search.corpus_size(given)
    index = ranked_search.build_index(given, corpus, block=block)
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id bigint, text string"), corpus, str(tmp_path), most=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(docs, items, 20), key=str)


def test_tasks_do_not_multiply(spark, tmp_path):
    """The index meets only partitions with items, not every partition of a shuffle."""
    docs = spark.range(30).selectExpr("id as doc_id", "concat('w', id % 7, ' w', id) as text").repartition(4)
    items = spark.createDataFrame([(1, "w1 w8")], "item_id bigint, text string")
    held = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in held}
    corpus = ranked_search.corpus_size(docs)
    ranked_search.build_index(docs, corpus).write.parquet(f"{tmp_path}/index")
    try:
        for name, value in held.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("search", "tasks")
        assert ranked_search.search(spark.read.parquet(f"{tmp_path}/index"), items, corpus, str(tmp_path)).first().doc_id == 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("search") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 40


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    one = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    corpus = ranked_search.corpus_size(none)
    assert ranked_search.search(ranked_search.build_index(none, corpus), one, corpus, str(tmp_path)).collect() == []
    docs = one.withColumnRenamed("item_id", "doc_id")
    corpus = ranked_search.corpus_size(docs)
    assert ranked_search.search(ranked_search.build_index(docs, corpus), one.limit(0), corpus, str(tmp_path)).collect() == []
