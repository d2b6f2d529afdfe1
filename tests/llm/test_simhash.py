"""SimHash fingerprints and groups against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from fennec.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes: list[int], distance: int) -> list[int]:
    group = list(range(len(codes)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= distance:
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return [root(i) for i in range(len(codes))]


def made_codes(n: int, seed: int) -> list[int]:
    """Scattered codes, and dense groups of codes that differ in a few bits."""
    draw = np.random.default_rng(seed)
    out = [int(x) for x in draw.integers(0, 1 << 63, n, np.uint64)]
    for centre in out[:4]:
        out += [centre ^ int(sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 6), replace=False))) for _ in range(n // 4)]
    return list(dict.fromkeys(out))


def test_index_finds_every_link():
    codes = np.array(made_codes(600, 1), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    label = simhash.link_codes(codes, np.full(len(codes), len(codes)), 3)
    assert label.tolist() == plain_groups([int(c) for c in codes], 3)


def test_gray_order_changes_one_bit_at_a_time():
    codes = np.arange(256, dtype=np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert (np.bitwise_count(codes[1:] ^ codes[:-1]) == 1).all()


def test_large_buckets_are_parted_without_losing_a_link(spark):
    codes = made_codes(80, 2)
    rows = simhash.bucketed(spark.createDataFrame([(simhash._signed(c),) for c in codes], "code bigint"), 3, most=5).collect()
    buckets: dict[tuple[int, int], set[int]] = {}
    for r in rows:
        buckets.setdefault((r.mask, r.code & r.mask), set()).add(r.code)
    assert max(64 - (m % (1 << 64)).bit_count() for (m, _), held in buckets.items() if len(held) > 5) <= simhash.FREE_BITS
    meet = {(a, b) for held in buckets.values() for a in held for b in held}
    signed = [simhash._signed(c) for c in codes]
    assert all((a, b) in meet for a in signed for b in signed if ((a ^ b) % (1 << 64)).bit_count() <= 3)


@pytest.mark.parametrize("repeats", [1, 2])
def test_near_copies(spark, repeats):
    draw = np.random.default_rng(5)
    base = [f"Word{i}" for i in draw.integers(0, 300, 400)]
    texts = [" ".join(base), "\t".join(base).upper()]
    for k in range(12):
        changed = list(base)
        changed[k * 7] = "other"
        texts.append(" ".join(changed))
    texts += [" ".join(f"w{i}" for i in draw.integers(0, 500, 60)) for _ in range(20)]
    texts += [None, "", " \n ", "one", "One", "two words", "É é", "long text " * 40_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] * repeats + [(None, texts[0], "y"), (None, "nothing like it", "y")]
    codes = [plain_fingerprint(t) for _, t, _ in rows]
    groups = plain_groups(codes, 3)
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if groups[i] == g and rows[i][0] is not None), default=None) for g in groups}
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string, code string"))
    wanted = sorted(((r[0], simhash._signed(c), lowest[g]) for r, c, g in zip(rows, codes, groups, strict=True)), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == wanted


def test_no_rows(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
