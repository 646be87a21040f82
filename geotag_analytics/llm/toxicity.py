"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained: one holds passages typical of toxic
text, the other of ordinary text.  A text is cut into overlapping windows; a
window that compresses clearly shorter with the toxic dictionary than with the
ordinary one counts against the text.  Both thresholds, the one for windows and
the one for texts, are calibrated on labelled texts that the dictionaries were
not trained on.

A short word is one window.  Over a longer run of letters, such as a compound or
a clause in a script without spaces, windows slide letter by letter to its end,
since a toxic word may begin anywhere in it.

Zstandard has a fixed cost of several bytes a match, too coarse for windows of
a few letters.  So each letter is written as a four-byte code of itself and the
two letters before it: shared passages then save four bytes a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotag_analytics.llm.columns import blocks, utf8
from geotag_analytics.llm.labels import held_out, training_sample

WINDOW = 8
SHORTEST = 4
ORDINARY_WINDOWS = 10_000
SAMPLE_PER_CLASS = 1_500
TOXIC_SCORE = 0.5
REMEMBERED = 2_000_000
#: An ordinary text taken for toxic weighs as much as so many missed toxic ones.
FALSE_ALARM = 5
SPACE = np.uint64(32)

_BYTES = np.arange(256, dtype=np.uint8)
_IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | (((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122))
#: Lower-case letters, digits and bytes beyond ASCII; all others become a space.
_FOLDED = np.where(_IN_WORD, np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES), 32).astype(np.uint8)


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    margin: int
    weights: np.ndarray


def _folded_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded text with at most two bytes a letter, which bytes begin a letter, and where each text starts.

    The first of three bytes hardly tells letters of one script apart, and with
    it a window would hold little more than two of them.
    """
    data, offsets = utf8(column)
    further = np.concatenate([data & 0xC0 == 0x80, [False, False]])
    here, next_too = further[:-2], further[1:-1]
    kept = ~(next_too & further[2:])
    before = np.concatenate([[np.uint8(0)], data])[:-1]
    folded = np.where(here & next_too, data ^ (before & 1) << 6, _FOLDED[data])
    return folded[kept], (~here | next_too)[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def word_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows of up to ``WINDOW`` bytes over every word, packed into integers, and each one's text number.

    One begins with each word; in a longer word, one with each further letter
    until a window reaches the word's end.
    """
    letters, begins, offsets = _folded_letters(column)
    size = len(letters)
    folded = np.concatenate([letters, np.full(WINDOW, 32, np.uint8)])
    word = letters != 32
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    starts = offsets[:-1][offsets[:-1] < size]
    opens[starts] = word[starts]
    breaks = ~word
    breaks[starts] = True
    first, breaks = np.flatnonzero(opens), np.append(np.flatnonzero(breaks), size)
    ends = breaks[np.searchsorted(breaks, first, side="right")]
    long = ends - first > WINDOW
    slid = np.zeros(size + 1, np.int8)
    slid[first[long]] = 1
    slid[ends[long] - WINDOW + 1] = -1
    at = np.flatnonzero(opens | begins & (np.cumsum(slid[:-1], dtype=np.int8) > 0))
    text = np.searchsorted(offsets, at, side="right") - 1
    packed, inside = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    for k in range(WINDOW):
        letter = folded[at + k]
        inside &= (letter != 32) & (at + k < offsets[text + 1])
        packed = (packed << np.uint64(8)) | np.where(inside, letter, 32).astype(np.uint64)
    return packed, text


def _letters(windows: np.ndarray) -> np.ndarray:
    """One row a window: a space, its letters, and spaces up to the end."""
    spread = windows.astype(">u8").view(np.uint8).reshape(-1, WINDOW)
    return np.pad(spread, ((0, 0), (1, 1)), constant_values=32)


def _coded(letters: np.ndarray) -> np.ndarray:
    """Each letter with the two before it, hashed to four bytes."""
    wide = np.pad(letters.astype(np.uint64), ((0, 0), (2, 0)))
    mixed = (wide[:, :-2] << np.uint64(16) | wide[:, 1:-1] << np.uint64(8) | wide[:, 2:]) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)).astype("<u4")


def _used(windows: np.ndarray) -> np.ndarray:
    """Letters to compress of each window: its space, its letters and, of a short word, the space after it."""
    letters = (_letters(windows) != 32).sum(axis=1)
    return letters + 1 + (letters < WINDOW)


def _dictionary(windows: np.ndarray, lengths: np.ndarray) -> bytes:
    coded = _coded(_letters(windows))
    return b"".join(row[:n].tobytes() for row, n in zip(coded, lengths))


class Distances:
    """Compressed lengths of windows with either dictionary, in bulk."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = [self._compressor(content) for content in (ordinary, toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            window_log=19, hash_log=17, chain_log=15, min_match=7, strategy=zstandard.STRATEGY_DFAST,
            write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        kept = zstandard.ZstdCompressionDict(content.ljust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=kept, compression_params=settings)

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each window over the ordinary one."""
        if not len(windows):
            return np.zeros(0, np.int64)
        coded = _coded(_letters(windows))
        places = np.stack([np.arange(len(windows)) * 4 * coded.shape[1], 4 * _used(windows)], axis=1)
        parts = zstandard.BufferWithSegments(coded.tobytes(), places.astype("<u8").tobytes())
        ordinary, toxic = (
            np.fromiter((len(x) for x in compressor.multi_compress_to_buffer(parts, threads=1)), np.int64, len(windows))
            for compressor in self.compressors
        )
        return ordinary - toxic


def _by_text(windows: np.ndarray, text: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows cut to ``letters``, and in how many texts each occurs."""
    cut = windows & ~np.uint64((1 << 8 * (WINDOW - letters)) - 1)
    order = np.lexsort((text, cut))
    cut, text = cut[order], text[order]
    first = np.ones(len(cut), bool)
    first[1:] = (cut[1:] != cut[:-1]) | (text[1:] != text[:-1])
    return np.unique(cut[first], return_counts=True)


def train_dictionaries(toxic: pa.Array, ordinary: pa.Array) -> tuple[bytes, bytes]:
    """Word beginnings far more common in toxic texts than in others, and the windows most common in ordinary ones."""
    bad, good = word_windows(toxic), word_windows(ordinary)
    chosen, lengths, counts = [], [], []
    for letters in range(SHORTEST, WINDOW + 1):
        passages, texts = _by_text(*bad, letters)
        known, elsewhere = _by_text(*good, letters)
        if len(known):
            at = np.minimum(np.searchsorted(known, passages), len(known) - 1)
            elsewhere = np.where(known[at] == passages, elsewhere[at], 0)
        else:
            elsewhere = np.zeros(len(passages))
        ratio = texts / max(len(toxic), 1) / ((elsewhere + 0.5) / max(len(ordinary), 1))
        telling = (texts >= max(3, 0.02 * len(toxic))) & (ratio > 15)
        passages = passages[telling]
        padded = passages | np.uint64(int.from_bytes(b"\0" * letters + b" " * (WINDOW - letters), "big"))
        ended = (_letters(padded) != 32).sum(axis=1) < letters
        chosen.append(padded)
        lengths.append(np.where(ended, _used(padded), letters + 1))
        counts.append(texts[telling])
    order = np.argsort(np.concatenate(counts), kind="stable")
    windows, texts = _by_text(*good, WINDOW)
    common = windows[np.argsort(-texts, kind="stable")[:ORDINARY_WINDOWS]][::-1]
    return _dictionary(np.concatenate(chosen)[order], np.concatenate(lengths)[order]), _dictionary(common, _used(common))


def _features(found: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.log1p(found), np.log1p(1000 * found / np.maximum(words, 1)), np.ones(len(found))], axis=1)


def train(toxic: pa.Array, ordinary: pa.Array) -> Model:
    """Dictionaries from all given texts, thresholds from texts outside those a trial pair was trained on.

    Without toxic texts nothing is found toxic.
    """
    distance = Distances(*train_dictionaries(toxic.take(np.arange(0, len(toxic), 2)), ordinary.take(np.arange(0, len(ordinary), 2))))
    rest = pa.concat_arrays([toxic.take(np.arange(1, len(toxic), 2)), ordinary.take(np.arange(1, len(ordinary), 2))])
    label = np.arange(len(rest)) < len(toxic) // 2
    windows, text = word_windows(rest)
    distinct, which = np.unique(windows, return_inverse=True)
    saved, words = distance(distinct)[which], np.bincount(text, minlength=len(rest))

    def separation(margin: int) -> float:
        found = np.bincount(text, saved >= margin, len(rest)) > 0
        return found[label].mean() - FALSE_ALARM * found[~label].mean() if label.any() and not label.all() else 0

    margins = range(5, 17)
    gains = np.array([separation(m) for m in margins])
    margin = int(np.median(np.flatnonzero(gains >= gains.max() - 0.002))) + margins[0]
    x = _features(np.bincount(text, saved >= margin, len(rest)), words)
    weights, share = np.array([1.0, 1.0, -3.0]), np.where(label, max(label.sum(), 1), max((~label).sum(), 1) / FALSE_ALARM)
    for _ in range(3000 if len(rest) else 0):
        error = 1 / (1 + np.exp(-x @ weights)) - label
        weights = weights - 0.3 * ((error / share) @ x + 0.001 * weights)
    return Model(*train_dictionaries(toxic, ordinary), margin, weights)


class Scorer:
    """Scores texts; remembers the verdicts on windows seen before."""

    def __init__(self, model: Model):
        self.model, self.distance = model, Distances(model.toxic, model.ordinary)
        self.seen, self.verdicts = np.zeros(0, np.uint64), np.zeros(0, bool)

    def _verdicts(self, windows: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.seen, windows)
        known = at < len(self.seen)
        known[known] = self.seen[at[known]] == windows[known]
        fresh = windows[~known]
        verdicts = np.empty(len(windows), bool)
        verdicts[known] = self.verdicts[at[known]]
        verdicts[~known] = self.distance(fresh) >= self.model.margin
        if len(self.seen) + len(fresh) > REMEMBERED:
            self.seen, self.verdicts = windows, verdicts
        else:
            self.seen = np.insert(self.seen, at[~known], fresh)
            self.verdicts = np.insert(self.verdicts, at[~known], verdicts[~known])
        return verdicts

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity for every text of the column; null counts as empty."""
        windows, text = word_windows(column)
        distinct, which = np.unique(windows, return_inverse=True)
        found = np.bincount(text, self._verdicts(distinct)[which], len(column))
        words = np.bincount(text, minlength=len(column))
        return 1 / (1 + np.exp(-_features(found, words) @ self.model.weights))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Train on at most ``per_class`` labelled toxic documents and as many others."""
    sample = training_sample(docs, labels, "toxic", per_class)
    texts, label = sample["text"].combine_chunks(), sample["label"].to_numpy()
    return train(texts.take(np.flatnonzero(label == 1)), texts.take(np.flatnonzero(label == 0)))


def toxicity_score(model: Model, text: Column) -> Column:
    """Probability that each text is toxic."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for batch in batches:
            scores = [scorer(block) for block in blocks(batch)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    return F.arrow_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``predicted`` is 1 from a score of ``TOXIC_SCORE`` on.  Null and empty texts
    hold no toxic window and get the lowest score; repeated rows are scored
    alike; an empty table gives an empty result.  Other columns are not read.
    """
    scored = docs.select("doc_id", toxicity_score(fit(docs, labels), F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_SCORE``, with all their columns."""
    return docs.where(toxicity_score(fit(docs, labels), F.col("text")) < TOXIC_SCORE)
