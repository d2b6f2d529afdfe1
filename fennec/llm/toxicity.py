"""Toxicity: a small convolutional text classifier over hashed word embeddings.

Words are runs of letters and digits, in lower case.  Filters of several
widths slide over the embeddings of a text's words; the highest answer of
each filter anywhere in the text (max pooling) feeds a logistic output, so a
short insult in a long text still counts in full.  The network is trained
with NumPy on a bounded sample of labelled rows.  Embeddings exist for the
hashed words that several of these rows share; all other words have one
common embedding.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.columns import add_columns
from fennec.llm.quality import _LETTERS
from fennec.llm.words import find_words, slices, text_bytes, word_hashes

WIDTHS = (1, 2, 3)
_PAD = 2


@dataclass
class ToxicityModel:
    """Known word hashes in order, their embeddings, the filters and the output layer.

    Row 0 of ``embedding`` is for unknown words and row 1 for padding between texts.
    """

    known: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, ~_LETTERS)
    return word_hashes(words, fold_case=True), words.texts


def _padded(ids: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ids with padding after each text, so that no filter sees two texts; and each text's start."""
    counts = np.diff(texts)
    starts = np.concatenate(([0], np.cumsum(counts + _PAD)))
    out = np.ones(starts[-1], dtype=np.int32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)) * _PAD, counts)] = ids
    return out, starts[:-1]


def _answers(model: ToxicityModel, ids: np.ndarray) -> np.ndarray:
    """Every filter's answer at every position: sums of per-word tables, one per filter and place."""
    out, n = [], len(ids)
    for width, held in zip(WIDTHS, model.filters, strict=True):
        total = np.zeros((n, held.shape[2]), dtype=np.float32)
        for k in range(width):
            total[: n - k] += (model.embedding @ held[k])[ids[k:]]
        out.append(total)
    return np.concatenate(out, axis=1)


def _forward(model: ToxicityModel, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled answers per text, and the probabilities."""
    pooled = np.maximum(np.maximum.reduceat(_answers(model, ids), starts, axis=0) + model.offsets, 0)
    return pooled, 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30)))


def fit(labelled: DataFrame, share: float | None = None, dims: int = 8, filters: int = 6, passes: int = 8, batch: int = 64, rate: float = 0.01, seen_in: int = 3) -> ToxicityModel:
    """Train on the columns ``text`` and ``label`` (0 or 1).

    The word hashes of every row are gathered on the driver, so the caller
    bounds the number of rows.  A word gets its own embedding when
    ``seen_in`` rows contain it.  The first dimension starts at the word's log
    odds of standing in a toxic row, which the first filter looks for, so few
    passes over the rows are enough.  ``share`` is the share of toxic rows
    among all labelled rows, for a sample that holds more of them.
    """

    def gather(batches):
        for part in slices(batches, "text"):
            hashes, texts = _word_ids(part.column("text"))
            words = pa.ListArray.from_arrays(pa.array(texts.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("label"), words], ["label", "words"])

    rows = labelled.select("text", "label").mapInArrow(gather, "label int, words array<bigint>").toArrow()
    texts = [np.asarray(x.values).view(np.uint64) for x in rows.column("words")]
    labels = rows.column("label").to_numpy().astype(np.float64)
    order = sorted(range(len(texts)), key=lambda i: (len(texts[i]), texts[i].tobytes(), labels[i]))
    texts, labels = [texts[i] for i in order], labels[order] if len(order) else labels

    sets = [np.unique(x) for x in texts] or [np.zeros(0, np.uint64)]
    found, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    toxic = np.bincount(at, weights=np.repeat(labels, [len(x) for x in sets]), minlength=len(found)) if len(texts) else np.zeros(0)
    odds = np.log((toxic + 0.5) / (times - toxic + 0.5)) - np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    known, odds = found[times >= seen_in], odds[times >= seen_in]
    draw = np.random.default_rng(11)
    size = len(WIDTHS) * filters
    model = ToxicityModel(
        known,
        (draw.normal(size=(len(known) + 2, dims)) * 0.1).astype(np.float32),
        [(draw.normal(size=(w, dims, filters)) / np.sqrt(w * dims)).astype(np.float32) for w in WIDTHS],
        np.full(size, 0.05, np.float32),
        (draw.normal(size=size) * 0.3).astype(np.float32),
        0.0,
    )
    model.embedding[2:, 0] = odds
    model.embedding[:2] = 0
    model.filters[0][0, 0, 0], model.output[0] = 1, 1
    if len(set(labels)) < 2:
        model.output[:] = 0
        model.bias = float(np.clip(labels.mean() * 8 - 4, -4, 4)) if len(labels) else 0.0
        return model
    ids = [_known_ids(known, x) for x in texts]
    _train(model, ids, labels, passes, batch, rate, draw)
    if share and 0 < share < 1:
        model.bias += np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    return model


def _known_ids(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), dtype=np.int32)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 2, 0).astype(np.int32)


def _train(model: ToxicityModel, ids: list[np.ndarray], labels: np.ndarray, passes: int, batch: int, rate: float, draw: np.random.Generator) -> None:
    """Adam steps on the log loss.  Only a filter's best place in a text has a gradient."""
    parts = {"embedding": model.embedding, "offsets": model.offsets, "output": model.output} | {f"filter{w}": x for w, x in zip(WIDTHS, model.filters, strict=True)}
    first, second = ({k: np.zeros_like(x) for k, x in parts.items()} for _ in range(2))
    bias, filters, step = np.zeros(3), model.filters[0].shape[2], 0
    for _ in range(passes):
        shuffled = draw.permutation(len(ids))
        for at in range(0, len(ids), batch):
            chosen = shuffled[at : at + batch]
            counts = np.array([len(ids[i]) for i in chosen])
            words, starts = _padded(np.concatenate([ids[i] for i in chosen]), np.concatenate(([0], np.cumsum(counts))))
            answers = _answers(model, words)
            best = np.stack([s + answers[s : s + n + _PAD].argmax(axis=0) for s, n in zip(starts, counts, strict=True)])
            pooled = np.maximum(np.take_along_axis(answers, best, axis=0) + model.offsets, 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30)))
            wrong = ((p - labels[chosen]) / len(chosen)).astype(np.float32)
            back = wrong[:, None] * model.output * (pooled > 0)
            grads = {k: np.zeros_like(x) for k, x in parts.items()}
            grads["output"], grads["offsets"] = pooled.T @ wrong, back.sum(axis=0)
            for w, width in enumerate(WIDTHS):
                cols = slice(w * filters, (w + 1) * filters)
                for k in range(width):
                    seen = words[np.minimum(best[:, cols] + k, len(words) - 1)]
                    grads[f"filter{width}"][k] = np.einsum("tfd,tf->df", model.embedding[seen], back[:, cols])
                    np.add.at(grads["embedding"], seen, back[:, cols, None] * model.filters[w][k].T[None])
            grads["embedding"][:2] = 0
            step += 1
            for k, x in parts.items():
                first[k] += 0.1 * (grads[k] - first[k])
                second[k] += 0.01 * (grads[k] ** 2 - second[k])
                x -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
            g = wrong.sum()
            bias += [0, 0.1 * (g - bias[1]), 0.01 * (g * g - bias[2])]
            model.bias -= rate * bias[1] / (1 - 0.9**step) / (np.sqrt(bias[2] / (1 - 0.99**step)) + 1e-7)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Add the probability (0 to 1) that a text is toxic; the whole text is read.

    A null or empty text is scored like one unknown word.  Other columns pass
    through unchanged; one named ``column`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[np.ndarray]:
        hashes, edges = _word_ids(texts)
        ids, starts = _padded(_known_ids(held.value.known, hashes), edges)
        return [_forward(held.value, ids, starts)[1].astype(np.float64) if len(texts) else np.zeros(0)]

    return add_columns(docs, text, {column: T.DoubleType()}, compute, keep)


def calibrate(scored: DataFrame, language: str = "lang", label: str = "label", column: str = "score", clean: float = 0.995) -> DataFrame:
    """Per language, the threshold that ``clean`` of its harmless labelled rows stay under.

    The rows should not be among those that the model was fitted on, as it
    scores these too low.  One row per language: ``language`` and ``threshold``.
    A language with too few rows to have one above that share takes the
    threshold of all languages together.
    """
    harmless = scored.where(F.col(label) == 0)
    limit = F.percentile_approx(column, clean, 10_000)
    common = harmless.agg(limit).first()[0]
    enough = F.count(column) >= 1 / (1 - clean) - 1e-6
    return harmless.groupBy(language).agg(F.when(enough, limit).otherwise(F.lit(common)).alias("threshold"))


def judge(scored: DataFrame, thresholds: DataFrame, language: str = "lang", column: str = "score", default: float = 0.5) -> DataFrame:
    """Add ``threshold`` and ``toxic``; a language without a threshold of its own uses ``default``."""
    found = thresholds.select(F.col(language).alias("_language"), "threshold")
    joined = scored.drop("threshold", "toxic").join(found, F.col(language).eqNullSafe(F.col("_language")), "left").drop("_language")
    joined = joined.withColumn("threshold", F.coalesce("threshold", F.lit(default)))
    return joined.withColumn("toxic", F.col(column) >= F.col("threshold"))
