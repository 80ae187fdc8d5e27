"""Text quality from gradient-boosted trees over document statistics.

A text is described by a few numbers that its whole content decides: shares of
kinds of characters, lengths, repetition. Trees are fitted one after another to
what the sum of those before gets wrong, choosing splits on histograms of
binned values. All trees are kept in flat arrays with the children of node i at
2i + 1 and 2i + 2, so many texts go down many trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.llm.tables import sample_per_class

#: Labelled texts of each class that training uses at most.
SAMPLE_TEXTS = 10_000
TREES, DEPTH, RATE, BINS = 80, 5, 0.15, 64
#: Added to every leaf's weight, so few texts do not decide much.
SHRINKAGE = 2.0
#: Bytes read at a time, which bounds a task's memory for texts of any length.
PIECE = 1 << 20

STATISTICS = (
    "bytes", "words", "word_length", "longest_word", "distinct_words", "lines", "line_length", "distinct_lines", "capitals", "digits", "space",
    "sentence_marks", "other_marks", "beyond_ascii", "doubled_marks", "entropy",
)
_KINDS = np.zeros((256, 7))
for _kind, _chars in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), b" \t\n\v\f\r", b".,;:?!'\"()-", [c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,;:?!'\"()-"], range(128, 256))
):
    _KINDS[list(_chars), _kind] = 1
_MARK = _KINDS[:, 4] + _KINDS[:, 5] > 0


def statistics(text: bytes) -> list[float]:
    """The numbers named in ``STATISTICS``; all 0 for an empty text.

    Long texts are read in pieces; words and lines count as repeated within a piece.
    """
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.zeros(256)
    words = distinct = longest = lines = distinct_lines = doubled = 0
    for at in range(0, len(text), PIECE):
        piece = text[at : at + PIECE]
        codes = np.frombuffer(piece, np.uint8)
        counts += np.bincount(codes, minlength=256)
        doubled += np.count_nonzero((codes[1:] == codes[:-1]) & _MARK[codes[1:]])
        found = piece.split()
        words, distinct = words + len(found), distinct + len(set(found))
        longest = max(longest, max(map(len, found), default=0))
        found = [line for line in piece.split(b"\n") if line]
        lines, distinct_lines = lines + len(found), distinct_lines + len(set(found))
    size = len(text)
    lower, capitals, digits, space, sentence, other, beyond = counts @ _KINDS
    shares = counts[counts > 0] / size
    return [
        np.log1p(size), np.log1p(words), (size - space) / max(1, words), np.log1p(longest), distinct / max(1, words), np.log1p(lines), np.log1p(size / max(1, lines)),
        distinct_lines / max(1, lines), capitals / max(1, capitals + lower), digits / size, space / size, sentence / max(1, words), other / max(1, words),
        beyond / size, doubled / max(1, words), -(shares * np.log2(shares)).sum(),
    ]


class Forest(NamedTuple):
    """Trees as arrays: a row per tree, a column per node."""

    #: Logarithm of the odds before any tree.
    base: float
    feature: np.ndarray
    #: Greater values go to the right child.
    limit: np.ndarray
    #: What each leaf adds to the logarithm of the odds.
    leaf: np.ndarray

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Logarithm of the odds of label 1 of each row of statistics."""
        trees, node = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), np.int64)
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            right = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.limit[trees, node]
            node = 2 * node + 1 + right
        return self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_forest(rows: np.ndarray, label: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE) -> Forest:
    """Fit trees to rows of statistics and their labels (0 or 1).

    Without rows every text has even odds.
    """
    inner = 2**depth - 1
    forest = Forest(0.0, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(rows):
        return forest
    share = (label.sum() + 1) / (len(label) + 2)
    forest = forest._replace(base=float(np.log(share / (1 - share))))
    n, width = rows.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) for column in rows.T]
    # Bin b of a column holds values above edge b - 1 and up to edge b.
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    cell = bins + np.arange(width) * BINS
    odds = np.full(n, forest.base)
    for tree in range(trees):
        guess = _sigmoid(odds)
        wrong, weight = label - guess, guess * (1 - guess)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * BINS + cell).ravel()
            left = [
                np.bincount(at, np.repeat(x, width), size * width * BINS).reshape(size, width, BINS).cumsum(axis=2) for x in (wrong, weight)
            ]
            total = [x[:, :1, -1:] for x in left]
            gain = sum(g**2 / (h + SHRINKAGE) for g, h in (left, [t - x for t, x in zip(total, left)])) - total[0] ** 2 / (total[1] + SHRINKAGE)
            for k, best in enumerate(gain.reshape(size, -1).argmax(axis=1)):
                column, cut = divmod(int(best), BINS)
                if gain[k, column, cut] > 1e-6 and cut < len(edges[column]):
                    forest.feature[tree, first + k], forest.limit[tree, first + k] = column, edges[column][cut]
            right = rows[np.arange(n), forest.feature[tree, node]] > forest.limit[tree, node]
            node = 2 * node + 1 + right
        place = node - inner
        forest.leaf[tree] = rate * np.bincount(place, wrong, inner + 1) / (np.bincount(place, weight, inner + 1) + SHRINKAGE)
        odds += forest.leaf[tree, place]
    return forest


def _statistics_of(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([statistics(text.as_py()) for text in batch], pa.list_(pa.float64()))

    return describe(F.coalesce(text, F.lit("")).cast("binary"))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, seed: int = 5) -> Forest:
    """Fit trees to labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``. At most ``sample_texts`` documents of each class are used,
    those whose ids have the smallest seeded hash; only their statistics leave
    the tasks. Rows without an id or label do not count, repeated rows do.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    some = sample_per_class(known, "quality", F.xxhash64("doc_id", F.lit(seed)), sample_texts)
    # Two classes of at most ``sample_texts`` rows each.
    chosen = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    found = chosen.select("doc_id", "quality", _statistics_of(F.col("text")).alias("statistics")).toArrow()
    rows = np.array(found["statistics"].to_pylist()).reshape(-1, len(STATISTICS))
    label = found["quality"].to_numpy().astype(float)
    order = np.lexsort((*rows.T, label, found["doc_id"].to_numpy()))
    return fit_forest(rows[order], label[order])


def quality(text: Column, forest: Forest) -> Column:
    """Score from 0 to 1 of each whole text, higher the likelier its label is 1.

    Null counts as empty; an empty text has a score like any other.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = np.array([statistics(text.as_py()) for text in batch]).reshape(-1, len(STATISTICS))
            yield pa.array(_sigmoid(forest.odds(rows)))

    return score(F.coalesce(text, F.lit("")).cast("binary"))
