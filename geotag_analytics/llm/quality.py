"""Text quality scores from a small byte-level convolutional network.

The network reads raw UTF-8 bytes.  A text is cut into overlapping chunks that
cover all of it.  Each byte becomes a learned vector plus one flag that says
whether the bytes before it just repeat earlier ones; learned filters slide
over these, their strongest answers per chunk give the chunk's probability,
and the mean over the chunks, weighted by their bytes, gives the text's.

Training runs in numpy on a bounded sample of labelled texts; scoring is one
narrow pass over all documents with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.llm.columns import blocks, utf8
from geotag_analytics.llm.labels import held_out, training_sample

CHUNK, STRIDE = 512, 480
WIDTH, STEP = 6, 2
DIMENSIONS, FILTERS = 6, 24
SAMPLE_PER_CLASS = 1_500
KEEP_SCORE = 0.3

Network = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chunk_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and text numbers of the chunks; an empty text has one empty chunk."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - CHUNK) // STRIDE) + 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[text] + nth * STRIDE
    return starts, np.minimum(CHUNK, offsets[text + 1] - starts), text


def _chunk_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if not len(data):
        return np.zeros((len(starts), CHUNK), np.uint8)
    at = np.arange(CHUNK)
    taken = data[np.minimum(starts[:, None] + at, len(data) - 1)]
    return np.where(at < lengths[:, None], taken, 0).astype(np.uint8)


def repeats(chunks: np.ndarray, furthest: int = 40) -> np.ndarray:
    """Flags bytes that end eight bytes equal to those 2 to ``furthest`` places before."""
    found = np.zeros(chunks.shape, bool)
    for lag in range(2, furthest + 1):
        run = (chunks[:, lag:] == chunks[:, :-lag]) & (chunks[:, lag:] != 0)
        for width in (1, 2, 4):
            run = run[:, :-width] & run[:, width:]
        found[:, lag + 7 :] |= run
    return found


def _patches(net: Network, chunks: np.ndarray) -> np.ndarray:
    seen = np.empty((*chunks.shape, DIMENSIONS + 1), np.float32)
    seen[..., :DIMENSIONS] = net["bytes"][chunks]
    seen[..., DIMENSIONS] = repeats(chunks)
    windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=1)[:, ::STEP]
    return windows.reshape(len(chunks), windows.shape[1], -1)


def _chunk_answers(net: Network, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer per chunk, and where it was."""
    answers = patches @ net["filters"]
    where = answers.argmax(axis=1)
    best = np.take_along_axis(answers, where[:, None, :], axis=1)[:, 0]
    return np.maximum(best + net["shift"], 0), where


def score_texts(net: Network, column: pa.Array, at_once: int = 256) -> np.ndarray:
    """Probability of label 1 for every text of the column; null counts as empty."""
    data, offsets = utf8(column)
    starts, lengths, text = chunk_texts(data, offsets)
    chances = np.empty(len(starts))
    for k in range(0, len(starts), at_once):
        part = slice(k, k + at_once)
        best, _ = _chunk_answers(net, _patches(net, _chunk_bytes(data, starts[part], lengths[part])))
        chances[part] = _sigmoid(best @ net["weights"] + net["bias"])
    weight = np.maximum(lengths, 1)
    mean = np.bincount(text, chances * weight, len(column)) / np.bincount(text, weight, len(column))
    return _sigmoid(net["scale"][0] * mean + net["scale"][1])


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 6, batch: int = 32, seed: int = 11) -> Network:
    """Fit the network by gradient descent (Adam); both labels count alike.

    With one label only, the scores stay near that label; without rows, at one half.
    """
    rng = np.random.default_rng(seed)
    net = {
        "bytes": rng.normal(0, 0.5, (256, DIMENSIONS)),
        "filters": rng.normal(0, 0.2, ((DIMENSIONS + 1) * WIDTH, FILTERS)),
        "shift": np.zeros(FILTERS),
        "weights": rng.normal(0, 0.2, FILTERS),
        "bias": np.zeros(1),
        "scale": np.array([6.0, -3.0]),
    }
    net = {name: value.astype(np.float32) for name, value in net.items()}
    labels = np.asarray(labels, np.float64)
    if not len(labels):
        return net
    data, offsets = utf8(texts)
    starts, lengths, text = chunk_texts(data, offsets)
    first = np.searchsorted(text, np.arange(len(labels) + 1))
    share = max(labels.mean(), 1e-9), max(1 - labels.mean(), 1e-9)
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in net.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), batch):
            rows = order[k : k + batch]
            picked = [
                np.unique(np.linspace(first[r], first[r + 1] - 1, 8).astype(int)) for r in rows
            ]
            own = np.repeat(np.arange(len(rows)), [len(p) for p in picked])
            picked = np.concatenate(picked)
            grads = _gradients(
                net, _chunk_bytes(data, starts[picked], lengths[picked]), np.maximum(lengths[picked], 1),
                own, labels[rows], np.where(labels[rows] == 1, 0.5 / share[0], 0.5 / share[1]),
            )
            step += 1
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                scaled = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
                net[name] -= (0.01 * scaled).astype(np.float32)
    return net


def _gradients(
    net: Network, chunks: np.ndarray, sizes: np.ndarray, own: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Network:
    """Gradients of the weighted log loss of one batch of texts, given as their chunks."""
    patches = _patches(net, chunks)
    best, where = _chunk_answers(net, patches)
    chance = _sigmoid(best @ net["weights"] + net["bias"])
    part = sizes / np.bincount(own, sizes)[own]
    mean = np.bincount(own, chance * part)
    error = (_sigmoid(net["scale"][0] * mean + net["scale"][1]) - labels) * weights / len(labels)
    to_chunk = error[own] * net["scale"][0] * part * chance * (1 - chance)
    to_best = to_chunk[:, None] * net["weights"] * (best > 0)
    strongest = np.take_along_axis(patches, where[:, :, None], axis=1)
    to_patch = (to_best[:, :, None] * net["filters"].T).reshape(-1, DIMENSIONS + 1, WIDTH)[:, :DIMENSIONS]
    places = (where * STEP)[:, :, None] + np.arange(WIDTH)
    touched = np.take_along_axis(chunks[:, None, :], places, axis=2).ravel()
    return {
        "bytes": np.stack(
            [np.bincount(touched, to_patch[:, d].ravel(), 256) for d in range(DIMENSIONS)], axis=1
        ),
        "filters": np.einsum("cf,cfp->pf", to_best, strongest),
        "shift": to_best.sum(axis=0),
        "weights": to_chunk @ best,
        "bias": np.array([to_chunk.sum()]),
        "scale": np.array([(error * mean).sum(), error.sum()]),
    }


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network:
    """Train on at most ``per_class`` labelled documents of each quality."""
    sample = training_sample(docs, labels, "quality", per_class)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def quality_score(net: Network, text: Column) -> Column:
    """The network's probability of good quality for each text."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [score_texts(net, block) for block in blocks(batch)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``predicted`` is 1 from a score of ``KEEP_SCORE`` on.  Null and empty texts
    get the network's answer to an empty text; repeated rows are scored alike;
    an empty table gives an empty result.  Other columns of ``docs`` are not read.
    """
    scored = docs.select("doc_id", quality_score(fit(docs, labels), F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``KEEP_SCORE``, with all their columns."""
    return docs.where(quality_score(fit(docs, labels), F.col("text")) >= KEEP_SCORE)
