"""Token alignment against a plain version that compares every pair of tokens, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from fennec.llm import alignment

TEXTS = [
    "The unbelievable misunderstanding of tokenizers, isn't it?",
    "Ünïcödé straße 北京大学 naïve 🙂🙂 ﬁne",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "line one\nline two\t tabs  and   spaces ",
    "<|endoftext|> is plain text here, <s> too",
    "de der die das Häuser 12345678 3.14159",
    " leading space",
    "The unbelievable misunderstanding of tokenizers, isn't it?",
    "▁ a piece's own mark",
    "x",
    "",
    None,
    "many words make a long text, don't they? " * 6_000,
]


def plain(texts: list[str | None]) -> list[tuple]:
    """Encode with the public libraries and link tokens by their byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = {i: token for token, i in alignment.read_byte_level(os.path.join(folder, "byte_bpe_50k.json")).items()}
    held, count = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        of_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b), strict=True)]
        of_a = [a_bytes[i] for i in ids_a]
        if not text or b"".join(of_a) != (" " + text).encode() or b"".join(of_b) != (" " + text).encode():
            held.append(None)
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in of_a]).tolist(), np.cumsum([len(x) for x in of_b]).tolist()
        links, j = [], 0
        for i, end in enumerate(ends_a):
            start = ends_a[i - 1] if i else 0
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(ends_b) and (ends_b[k - 1] if k else 0) < end:
                links.append((ids_a[i], ids_b[k]))
                k += 1
        cuts, groups, i, j = sorted(set(ends_a) & set(ends_b)), [], 0, 0
        for cut in cuts:
            to_a, to_b = ends_a.index(cut, i) + 1, ends_b.index(cut, j) + 1
            groups.append(",".join(map(str, ids_a[i:to_a])) + "|" + ",".join(map(str, ids_b[j:to_b])))
            i, j = to_a, to_b
        count.update(links)
        held.append((len(ids_a), len(ids_b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best: dict[int, int] = defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    return [
        (0, 0, 0, 0, "", 0, 0) if x is None else (*x[:3], len(x[3]), x[4], sum(count[p] == best[p[1]] for p in x[3]), sum(count[p] for p in x[3]))
        for x in held
    ]


def test_alignment(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "y"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, pairs string").repartition(3)
    wanted = plain([r[1] for r in rows])
    assert any(w[0] == 0 for w, r in zip(wanted, rows, strict=True) if r[1]) and sum(w[0] > 0 for w in wanted) > 8
    found = alignment.align_tokens(docs, most=200)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((r[0], *w) for r, w in zip(rows, wanted, strict=True)), key=str)


def test_common_ends_are_found_in_any_interval():
    draw = np.random.default_rng(1)
    for share in (0.01, 0.3, 0.9):
        ends = np.arange(1, 3001)
        a, b = (np.union1d(ends[draw.random(3000) < share], [1000, 3000]) for _ in "ab")
        texts = np.array([0, np.searchsorted(a, 1000) + 1, np.searchsorted(a, 1000) + 1, len(a)])
        assert (alignment.common_ends(a, b, texts) == np.isin(a, b)).all()


def test_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
