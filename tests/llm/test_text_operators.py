"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fennec.llm import bpe, kd_shards, mixing, page_text, passages, quality, queries, similar, spots, toxicity
from fennec.llm.components import components
from fennec.llm.offsets import running_sums
from fennec.llm.words import text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int"


def made_texts() -> list[str | None]:
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "é x", "!!"]
    texts = [" ".join(draw.choice(words, n)) for n in draw.integers(1, 120, 40)]
    base = texts[5] + " " + texts[6] + " " + texts[7]
    near = [base.replace(" the ", f" the{i} ", 1) + f" end{i}" for i in range(6)]
    return [*texts, base, base, *near, f"{texts[1]}\n{texts[2]}\t {base}", None, "", " \n\t", "one", "a a a a a a a a a a a a a a a a", "long " * 30_000, "  x\x1c y\x85", None]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """The texts with a column that clashes with a result, a null key and a hot source."""
    rows = [(i, t, [None, "en", "de"][i % 3], None if i % 7 == 0 else "hot" if i % 2 else f"s{i % 5}", 1) for i, t in enumerate(made_texts())]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([*rows, (None, rows[40][1], "en", "hot", 1)], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_passages(docs):
    texts = {i: WORD.findall(t or "") for i, t in enumerate(made_texts())}
    first = {}
    for i, w in texts.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    found = passages.remove_repeated(docs)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed"]
    for row in found.collect():
        w = texts.get(row.doc_id) or WORD.findall(row.text or "")
        gone = {j for k in range(len(w) - 12) if row.doc_id is not None and first[tuple(w[k : k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert WORD.findall(row.text or "") == [x for j, x in enumerate(w) if j not in gone]


def test_near_duplicates(docs):
    rows = [r.asDict() for r in docs.collect()]
    sets = []
    for r in rows:
        w = WORD.findall(r["text"] or "")
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))})
    like = [[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in range(len(rows)) if like[i][j])]) for i in range(len(rows))]
    lowest = defaultdict(list)
    for i, g in enumerate(group):
        lowest[g].append(rows[i]["doc_id"])
    wanted = Counter((r["doc_id"], min((x for x in lowest[group[i]] if x is not None), default=None), sum(like[i])) for i, r in enumerate(rows))
    assert Counter(map(tuple, similar.near_duplicates(docs).collect())) == wanted


def test_bands_reach_the_recall():
    bands, rows = similar.choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= 128


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a int, b int")
    assert {r.node: r.component for r in components(links).collect()} == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_tokens_equal_those_of_whole_texts(docs):
    import tiktoken

    ranks = bpe.read_ranks()
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(enumerate(made_texts()))
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    assert decoded.columns == ["doc_id", "lang", "source", "n_words", "tokens", "decoded"]
    for row in decoded.where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        assert row.tokens == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).isEmpty()


def test_words_are_cut_where_the_split_pattern_allows():
    """Texts made up for the test from every kind of white space, letters and characters that look alike in bytes."""
    blank = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    word = re.compile(f" ?[^{blank}]+|[{blank}]+(?![^{blank}])|[{blank}]+")
    draw = np.random.default_rng(4)
    kinds = [*"  \n\tab\x1c\x85\xa0\u1680\u2000\u200a\u200b\u2028\u2029\u202f\u205f\u3000", "é", "\xc5", "、", "ツ", "😀"]
    texts = [*("".join(draw.choice(kinds, n)) for n in draw.integers(0, 12, 3000)), None, "", *kinds]
    data, offsets = text_bytes(pa.array(texts))
    starts = bpe._word_starts(data, offsets)
    ends = [*starts.tolist(), len(data)]
    assert [data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])] == [w for t in texts for w in word.findall(t or "")]


def test_unknown_token_ids_are_an_error(spark):
    ids = spark.createDataFrame([([0, 2],), (None,), ([],)], "tokens array<int>")
    assert [bytes(r.decoded) for r in bpe.decode(ids, {b"a": 0, b"b": 1, b"c": 2}).collect()] == [b"ac", b"", b""]
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(ids, {b"a": 0, b"d": 3}).collect()


def test_each_language_has_its_own_toxicity_threshold(spark):
    """Scores made up for the test: harmless German texts score higher than English ones, and French has few."""
    rows = [(lang, 0, i / 1000 + low) for lang, low, n in (("en", 0.0, 100), ("de", 0.5, 100), ("fr", 0.9, 3)) for i in range(n)]
    scored = spark.createDataFrame([*rows, ("en", 1, 0.99)], "lang string, label int, score double")
    thresholds = toxicity.calibrate(scored, clean=0.95)
    found = {r.lang: r.threshold for r in thresholds.collect()}
    assert found["en"] == pytest.approx(0.094, abs=0.002)
    assert found["de"] == pytest.approx(0.594, abs=0.002)
    assert 0.58 < found["fr"] < 0.6
    judged = toxicity.judge(spark.createDataFrame([("en", 0.2), ("de", 0.2), ("es", 0.6)], "lang string, score double"), thresholds)
    assert {r.lang: r.toxic for r in judged.collect()} == {"en": True, "de": False, "es": True}


def test_mix_meets_its_targets(docs):
    known = docs.where("doc_id is not null")
    sized, targets = mixing.size_and_targets(known)
    goals = {r.source: r for r in targets.collect()}
    drawn = mixing.draw_blocks(sized, targets, block=64).groupBy("source").agg(F.sum("n_words").alias("n")).collect()
    assert {r.source: r.n for r in drawn} == {s: round(r.target) for s, r in goals.items()}
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in goals.values())
    assert sum(r.target for r in goals.values()) == pytest.approx(sum(r.source_size for r in goals.values()))
    mixed = mixing.mix_documents(known)
    texts = dict(enumerate(made_texts()))
    assert mixed.columns == docs.columns
    assert all(all(part in texts[r.doc_id] for part in r.text.split("\n")) for r in mixed.collect())


def test_repeated_rows_are_mixed_and_kept_once_each(spark):
    """Made-up rows: a row delivered twice, one id for two texts, and copies without an id."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[3] + " end"), (3, texts[1])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3)
    assert Counter((r.doc_id, r.text) for r in mixing.mix_documents(docs).collect()) == Counter(rows)
    sized, targets = mixing.size_and_targets(docs)
    assert mixing.draw_blocks(sized, targets).groupBy("id").agg(F.sum("n_words").alias("n")).where("n > 41").isEmpty()
    kept = Counter((r.doc_id, r.text[0]) for r in corpus_pipeline.keep_one_of_alike(spark, docs, "").collect())
    assert kept == Counter([(1, "a"), (2, "b"), (2, "c"), (None, "d")])


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 97 + 1).alias("size"), F.when(F.col("id") < 1300, 5).otherwise(F.col("id")).alias("group"), (F.col("id") % 9).alias("a"), F.lit(1).cast("bigint").alias("b"))
    total = rows.agg(F.sum("size")).first()[0]
    placed = kd_shards.kd_shards(rows, ["a", "b"], total / 8).withColumn("one", F.lit(1))
    found = running_sums(placed, ["shard"], ["id"], {"slot": "one"}).toPandas()
    assert sorted(found.shard.unique()) == list(range(8))
    assert found.groupby("shard")["size"].sum().between(0.9 * total / 8, 1.1 * total / 8).all()
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard").slot)
    assert kd_shards.kd_shards(rows.limit(0), ["a", "b"], 10).isEmpty()


def test_alike_fingerprints(spark):
    draw = np.random.default_rng(9)
    bases = [[f"the w{x}" for x in draw.integers(0, 900, n)] for n in (12, 30, 31, 80)]
    texts = [" ".join(b[:k] + [f"the new{v}"] * (v > 0) + b[k + v % 2 :]) for b in bases for v, k in enumerate((0, 3, 5, 9))]
    docs = spark.createDataFrame([*enumerate([*texts, texts[4], None, "", "the of"]), (None, texts[5])], "doc_id int, text string")
    sets = {r.doc_id: set(r.s) for r in docs.where("doc_id is not null").select("doc_id", spots.spots(F.col("text")).alias("s")).collect()}
    lowest = {}
    for i in sorted(sets):
        lowest.setdefault(frozenset(sets[i]), i)
    wanted = {frozenset((i, j)) for a, i in lowest.items() for b, j in lowest.items() if i < j and a and b and len(a & b) >= 0.8 * len(a | b)}
    found = [frozenset((r.a, r.b)) for r in spots.alike(docs).collect()]
    assert wanted and len(found) == len(set(found)) and set(found) == wanted


def test_spots_cover_text_without_common_words(spark):
    table = " ".join(f"cell{i}" for i in range(40))
    texts = [f"Price of apples {table}", f"Price of apples {table[:100]}", f"Price of apples new {table}"]
    a, b, c = (set(r.s) for r in spark.createDataFrame(enumerate(texts), "i int, text string").select(spots.spots(F.col("text")).alias("s")).collect())
    assert len(a & b) < 0.5 * len(a | b)
    assert len(a & c) > 0.8 * len(a | c)


@pytest.mark.parametrize("model", [quality, toxicity])
def test_classifiers_learn(spark, model):
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice([f"w{i}" for i in range(60)], 30)) for _ in range(240)]
    rows = [(f"{t} {'grumble mumble ' * 5}{t}" if i % 3 == 0 else f"{t} {t}", int(i % 3 == 0)) for i, t in enumerate(texts)]
    fitted = model.fit(spark.createDataFrame(rows[:180], "text string, label int"))
    scored = model.score(spark.createDataFrame([*rows[180:], (None, 0), ("", 0)], "text string, label int"), fitted).toPandas()
    assert scored.score.between(0, 1).all()
    assert scored[scored.label == 1].score.min() > scored[scored.label == 0].score.max()
    assert model.score(spark.createDataFrame([], "text string"), fitted).isEmpty()


def test_pages(spark):
    page = "<html><body><div>Site menu</div><div>{}</div><p>Second&nbsp;&amp; last<br>line</p><div>All rights</div></body></html>"
    rows = [
        (1, "http://a.example/x/1", page.format("First story")),
        (2, "http://a.example/x/2", page.format("Other story").replace("Second", "Third")),
        (3, "http://b.example/", '<nav>Menu</nav><article><h1>Title</h1><p>Text<div class="comments">Me too</div><script>x("</p>")</script></article><footer>End</footer>'),
        (4, None, None),
        (5, "http://c.example/", "plain text"),
    ]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {1: "First story\nSecond & last line", 2: "Other story\nThird & last line", 3: "Title\nText", 4: "", 5: "plain text"}


def test_only_whole_unread_elements_are_skipped():
    html = "<article><p>One</p><video-player>Two</video-player><p>Three<button>Four</p><svg><title>x</title></svg><p><math><mi>a</mi></math> five</p><button>Six</button><script>'</style>'</script></article><p>End<style>p {}"
    assert [x for x, _ in page_text.text_lines(html)] == ["One", "Two", "ThreeFour", "a five", "End"]


@pytest.mark.parametrize("wrapper", ["<form>{}</form>", "<div class='content-sidebar-wrap'>{}</div>", "<div class='has-sidebar'><form>{}</form></div>"])
def test_articles_inside_wrappers(wrapper):
    inner = "<div class='sidebar'>Side</div>{}<div class='related'><article>Tease</article></div><nav><article>Menu</article></nav>"
    for story in ("<article>A long story</article>", "<main class='no-sidebar'>A long story</main>"):
        assert [x for x, zone in page_text.text_lines(wrapper.format(inner.format(story))) if zone >= 0] == ["A long story"]
    assert page_text.text_lines(wrapper.format("<div>A long story</div>")) == [("A long story", 0)]


def test_stories_outside_marked_elements_are_kept():
    page = "<div>Site menu</div><div>{} story in plain elements</div><article>{} teaser</article><div>All rights</div>"
    a, b = (page_text.text_lines(page.format(x, x)) for x in ("First", "Other"))
    lines, zones = map(list, zip(*a, strict=True))
    assert page_text.main_text(lines, zones, [[x for x, _ in b]]) == "First story in plain elements\nFirst teaser"
    assert page_text.main_text(lines, zones, []) == "First teaser"


def test_common_lines():
    draw = np.random.default_rng(1)
    for _ in range(60):
        a, b = (list(map(str, draw.integers(0, 5, draw.integers(0, 12)))) for _ in range(2))
        length = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1, j + 1] = length[i, j] + 1 if x == y else max(length[i, j + 1], length[i + 1, j])
        found = sorted(page_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == length[-1, -1] and all(a[i] in rest for i in found)


@pytest.mark.parametrize("part", ['<h2 id="cookies">{}</h2>', '<div class="share-price">{}</div>', '<section id="related-work">{}</section>', '<p class="notice">{}</p>'])
def test_parts_of_an_article_are_kept_whatever_their_name(part):
    lines = page_text.text_lines(f"<article><p>One</p>{part.format('Two')}<p>Three</p></article>")
    assert lines == [("One", 1), ("Two", 1), ("Three", 1)]


def test_differencing_decides_on_parts_that_sites_repeat():
    page = '<article><p>{0}</p><div class="newsletter-box">Get our news<p>{0} letter</p></div><div class="comment-list">{0} says</div><div class="ad">Buy {0}</div></article>'
    a, b = (page_text.text_lines(page.format(x)) for x in ("First", "Other"))
    lines, zones = map(list, zip(*a, strict=True))
    assert page_text.main_text(lines, zones, [[x for x, _ in b]]) == "First\nFirst letter"
    assert page_text.main_text(lines, zones, []) == "First\nGet our news\nFirst letter"


def test_equal_texts_of_several_languages_share_a_shard(spark, tmp_path):
    draw = np.random.default_rng(6)
    texts = [*("word " * n for n in draw.integers(1, 400, 300)), None, ""]
    rows = [(i, texts[k], str(draw.choice(["en", "de", "fr", "es"]))) for i, k in enumerate(draw.integers(0, len(texts), 3000))]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_shards(spark, str(tmp_path)).toPandas()
    assert found.groupby("text_crc32").shard.nunique().max() == 1
    assert found.groupby("shard")["size"].sum().between(0.93 * found["size"].sum() / 8, 1.07 * found["size"].sum() / 8).all()


def test_columns_with_the_operators_own_names(spark):
    """Extra columns named like inner ones come back unchanged, from operators and pipeline stages."""
    extra = ["owner", "turn", "_words", "_cuts", "_row", "_digest", "score", "_score", "id", "size", "slot", "key", "code", "bands", "group_id", "tokens_", "given_0"]
    texts = [f"{' '.join(f'w{(i * k) % 97}' for k in range(30))} end" for i in range(1, 30)] + [None]
    rows = [(i, t, "en", "s", 5, *(f"{c}{i}" for c in extra)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *extra])
    wanted = {r[0]: r[5:] for r in rows}
    made = {
        "passages": passages.remove_repeated(docs),
        "mix": mixing.mix_documents(docs),
        "tokens": bpe.encode(docs, bpe.read_ranks()),
        "cut": corpus_pipeline.cut_passages(spark, docs, ""),
        "one": corpus_pipeline.keep_one_of_alike(spark, docs, ""),
    }
    for name, found in made.items():
        held = found.select("doc_id", *extra).collect()
        assert held and all(tuple(r)[1:] == wanted[r.doc_id] for r in held), name
