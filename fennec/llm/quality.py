"""Quality classifier: logistic regression over hashed word n-grams.

Tokens are runs of letters and digits, and runs of other visible characters.
A token equal to the one before it counts as one common "repeat" token, so
that repetition looks the same whatever is repeated.  A text is the share of
each hashed token and token pair in it.  The weights are trained with
follow-the-regularised-leader updates (FTRL-proximal) on a bounded sample of
labelled rows; scoring is a sparse dot product per text, in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fennec.llm.columns import add_columns
from fennec.llm.words import SPACE, Words, find_words, ngram_hashes, slices, text_bytes, word_hashes

BITS = 20
#: Shares of tokens are small numbers; this brings the features near 1.
SCALE = 10.0
_REPEAT = np.uint64(0x5265706561740001)

_LETTERS = np.zeros(256, dtype=bool)
for _from, _to in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _LETTERS[_from:_to] = True


@dataclass
class QualityModel:
    """Weights by hashed feature, and the constant term."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all texts, the text of each, and the number of features per text."""
    data, offsets = text_bytes(texts)
    plain, marks = find_words(data, offsets, ~_LETTERS), find_words(data, offsets, _LETTERS | SPACE)
    starts, ends = np.concatenate((plain.starts, marks.starts)), np.concatenate((plain.ends, marks.ends))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    tokens = Words(data, starts, ends, np.searchsorted(starts, offsets))
    hashes, of = word_hashes(tokens), tokens.text_of_word()
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    hashes[same] = _REPEAT
    pairs = ngram_hashes(hashes, 2)
    within = np.flatnonzero(of[1:] == of[:-1])
    every = np.concatenate((hashes, pairs[within]))
    of = np.concatenate((of, of[within]))
    return (every >> np.uint64(64 - BITS)).astype(np.int32), of, np.bincount(of, minlength=len(texts))


def fit(
    labelled: DataFrame,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
    passes: int = 6,
) -> QualityModel:
    """Train on the columns ``text`` and ``label`` (0 or 1).

    Every row is gathered as hashed features on the driver, so the caller
    bounds the number of rows.  Without rows, every score is 0.5.
    """

    def gather(batches):
        for part in slices(batches, "text"):
            found, of, counts = features(part.column("text"))
            both, times = np.unique(of.astype(np.int64) << BITS | found, return_counts=True)
            share = (SCALE * times / counts[both >> BITS]).astype(np.float32)
            edges = np.searchsorted(both >> BITS, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("label"),
                    pa.ListArray.from_arrays(edges, pa.array((both & ((1 << BITS) - 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(edges, pa.array(share)),
                ],
                ["label", "feature", "share"],
            )

    rows = labelled.select("text", "label").mapInArrow(gather, "label int, feature array<int>, share array<float>").toArrow()
    rows = rows.combine_chunks()
    labels = rows.column("label").to_numpy()
    found = [np.asarray(x.values) for x in rows.column("feature")]
    shares = [np.asarray(x.values, dtype=np.float64) for x in rows.column("share")]
    if not len(labels):
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    # The order of rows follows the partitions, so sort by content to repeat exactly.
    order = sorted(range(len(labels)), key=lambda i: (len(found[i]), found[i].tobytes(), labels[i]))
    order = np.random.default_rng(7).permutation(order)

    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        held = z[at]
        return np.where(np.abs(held) <= l1, 0.0, -(held - np.sign(held) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    bias = np.array([1 << BITS])
    for _ in range(passes):
        for i in order:
            at, x = np.concatenate((found[i], bias)), np.append(shares[i], 1.0)
            w = weight(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weight(np.arange((1 << BITS) + 1))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def score(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Add the probability (0 to 1) that a text has label 1.

    The whole text counts.  A null or empty text gets the score of the constant
    term.  Other columns pass through unchanged; one named ``column`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[np.ndarray]:
        found, of, counts = features(texts)
        sums = np.bincount(of, weights=held.value.weights[found], minlength=len(texts))
        return [1 / (1 + np.exp(-np.clip(SCALE * sums / np.maximum(counts, 1) + held.value.bias, -30, 30)))]

    return add_columns(docs, text, {column: T.DoubleType()}, compute, keep)
