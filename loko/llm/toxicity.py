"""Toxicity scores from a small bidirectional recurrent network.

A text is read as overlapping windows of words. Each word enters as a learned
vector of the word itself and the mean of learned vectors of its byte triples,
so unseen forms of a known insult are recognised. Gated recurrent units read
a window in both directions, attention weighs their states, and the score of a text is that of
its worst window. Labels are of whole texts, so training picks the worst window
of each text anew in every pass and learns from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.llm.tables import sample_per_class

WINDOW, STRIDE = 32, 24
WORD_ROWS, TRIPLE_ROWS = 1 << 16, 1 << 14
WORD_SIZE, TRIPLE_SIZE, STATE = 8, 8, 8
#: Labelled texts of each class that training uses at most.
SAMPLE_TEXTS = 1500
#: Words scored at a time, which bounds a task's memory for texts of any length.
CHUNK_WORDS = 1 << 16

Params = dict[str, np.ndarray]


def _letters() -> np.ndarray:
    """Bytes of words: digits, a-z (A-Z folded) and all beyond ASCII; others 0."""
    table = np.zeros(256, np.uint32)
    table[128:] = np.arange(128, 256)
    table[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    for c in range(ord("a"), ord("z") + 1):
        table[c] = table[c - 32] = c
    return table


LETTER = _letters()


def _row(code: np.ndarray, rows: int) -> np.ndarray:
    """Table row of each 32-bit code; ``rows`` is a power of two."""
    return ((code * np.uint32(2654435761)) >> np.uint32(33 - rows.bit_length())).astype(np.int32)


class Words:
    """The words of texts, as rows of the two tables of learned vectors."""

    def __init__(self, texts: list[bytes], at_once: int = 256):
        parts = [self._read(texts[i : i + at_once]) for i in range(0, max(1, len(texts)), at_once)]
        shift = np.cumsum([0] + [len(triples) for triples, *_ in parts])
        #: Row of the byte triple centred on each byte.
        self.triples = np.concatenate([p[0] for p in parts])
        self.starts = np.concatenate([p[1] + s for p, s in zip(parts, shift)])
        self.lengths = np.concatenate([p[2] for p in parts])
        self.words = np.concatenate([p[3] for p in parts])
        #: First word of each text, and the number of words.
        self.bounds = np.concatenate(([0], np.cumsum(np.concatenate([p[4] for p in parts]))))

    def _read(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        data = b"\0" + b"\0\0".join(texts) + b"\0\0"
        c = LETTER[np.frombuffer(data, np.uint8)]
        edge = np.diff((c > 0).astype(np.int8))
        starts = np.flatnonzero(edge == 1) + 1
        # The bytes beside a word count as 0.
        mixed = c * np.uint32(7919)
        mixed[1:] += c[:-1] * np.uint32(7919 * 7919)
        mixed[:-1] += c[1:]
        ends = np.concatenate(([0], np.cumsum([len(t) + 2 for t in texts], dtype=np.int64)))
        return (
            _row(mixed, TRIPLE_ROWS).astype(np.uint16),
            starts,
            np.flatnonzero(edge == -1) + 1 - starts,
            self._hashes(c, starts),
            np.diff(np.searchsorted(starts, ends)),
        )

    def _hashes(self, c: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A word's row follows from the sum of a hash of each byte and its place."""
        if not len(starts):
            return np.zeros(0, np.int32)
        place = np.arange(len(c), dtype=np.uint32)
        place[starts[0] :] -= np.repeat(starts.astype(np.uint32), np.diff(np.append(starts, len(c))))
        mixed = (c + np.uint32(1)) * (place * np.uint32(2246822519) + np.uint32(3266489917))
        mixed ^= mixed >> np.uint32(15)
        mixed[c == 0] = 0
        return _row(np.add.reduceat(mixed, starts, dtype=np.uint32), WORD_ROWS)

    def triple_means(self, table: np.ndarray, a: int, b: int) -> np.ndarray:
        """Mean triple vector of words ``a`` to ``b``."""
        first, last = self.starts[a], self.starts[b - 1] + self.lengths[b - 1]
        triples = np.append(self.triples[first:last], 0)
        # Every other sum is over the bytes between two words.
        at = np.stack((self.starts[a:b] - first, self.starts[a:b] + self.lengths[a:b] - first), axis=1).ravel()
        sums = [np.add.reduceat(column[triples], at)[::2] for column in np.ascontiguousarray(table.T)]
        return np.stack(sums, axis=1) / self.lengths[a:b, None].astype(np.float32)


def windows_of(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, word count and text of all overlapping windows; a text has at least one."""
    n = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(n)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[text] + place * STRIDE
    return start, np.minimum(WINDOW, bounds[text + 1] - start), text


def new_params(seed: int = 5) -> Params:
    """Small random vectors and weights."""
    rng = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    size, gates = WORD_SIZE + TRIPLE_SIZE, 3 * STATE
    return {
        "words": normal(WORD_ROWS, WORD_SIZE, scale=0.1),
        "triples": normal(TRIPLE_ROWS, TRIPLE_SIZE, scale=0.3),
        "in": normal(size, 2 * gates, scale=0.6),
        "in_bias": np.zeros(2 * gates, np.float32),
        "state": normal(2, STATE, gates, scale=0.3),
        "attend": normal(2 * STATE, scale=0.5),
        "out": normal(2 * STATE, scale=0.5),
        "out_bias": np.zeros(1, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(x: np.ndarray, real: np.ndarray, state: np.ndarray, keep: list | None) -> np.ndarray:
    """States after each step; ``x`` is (steps, windows, gates). Steps past a window's end change nothing."""
    h, k = np.zeros((x.shape[1], STATE), np.float32), STATE
    states = np.empty((len(x), x.shape[1], k), np.float32)
    for t in range(len(x)):
        u = h @ state
        zr = _sigmoid(x[t, :, : 2 * k] + u[:, : 2 * k])
        new = np.tanh(x[t, :, 2 * k :] + zr[:, k:] * u[:, 2 * k :])
        step = (1 - zr[:, :k]) * real[t][:, None]
        if keep is not None:
            keep.append((h, u, zr, new))
        h = h + step * (new - h)
        states[t] = h
    return states


def gate_inputs(p: Params, x: np.ndarray) -> np.ndarray:
    """What each word's input adds to the gates of both directions."""
    return (x.reshape(-1, x.shape[-1]) @ p["in"] + p["in_bias"]).reshape(*x.shape[:-1], -1)


def forward(p: Params, gates: np.ndarray, length: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Score (before the sigmoid) of each window from its words' gate inputs (steps, windows, gates)."""
    real = (np.arange(len(gates))[:, None] < length).astype(np.float32)
    half = gates.shape[2] // 2
    ahead, back = ([], []) if keep is not None else (None, None)
    states = np.concatenate(
        (
            _read(gates[:, :, :half], real, p["state"][0], ahead),
            _read(gates[::-1, :, half:], real[::-1], p["state"][1], back)[::-1],
        ),
        axis=2,
    )
    weight = np.exp(np.clip(states @ p["attend"], -30, 30)) * real
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = (weight[:, :, None] * states).sum(axis=0)
    if keep is not None:
        keep |= {"real": real, "ahead": ahead, "back": back, "states": states, "weight": weight, "pooled": pooled}
    return pooled @ p["out"] + p["out_bias"]


def _read_back(d_states: np.ndarray, real: np.ndarray, state: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``_read`` for its inputs and its weights."""
    k = STATE
    d_x = np.empty((*d_states.shape[:2], 3 * k), np.float32)
    d_weights, d_h = np.zeros_like(state), np.zeros_like(d_states[0])
    for t in range(len(d_states) - 1, -1, -1):
        h, u, zr, new = kept[t]
        d_h = d_h + d_states[t]
        on = real[t][:, None]
        z, r = zr[:, :k], zr[:, k:]
        d_new = d_h * (1 - z) * on * (1 - new * new)
        d_z = -d_h * (new - h) * on * z * (1 - z)
        d_r = d_new * u[:, 2 * k :] * r * (1 - r)
        d_x[t] = np.concatenate((d_z, d_r, d_new), axis=1)
        d_u = np.concatenate((d_z, d_r, d_new * r), axis=1)
        d_weights += h.T @ d_u
        d_h = d_h * (1 - (1 - z) * on) + d_u @ state.T
    return d_x, d_weights


def gradients(p: Params, x: np.ndarray, length: np.ndarray, d_score: np.ndarray, keep: dict) -> tuple[Params, np.ndarray]:
    """Gradients for all weights and for the words' inputs, given those of the scores."""
    states, weight, real = keep["states"], keep["weight"], keep["real"]
    d_pooled = d_score[:, None] * p["out"]
    d_weight = (d_pooled * states).sum(axis=2)
    d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_states = weight[:, :, None] * d_pooled + d_attend[:, :, None] * p["attend"]
    ahead = _read_back(d_states[:, :, :STATE], real, p["state"][0], keep["ahead"])
    back = _read_back(d_states[::-1, :, STATE:], real[::-1], p["state"][1], keep["back"])
    d_gates = np.concatenate((ahead[0], back[0][::-1]), axis=2)
    flat, d_flat = x.reshape(-1, x.shape[2]), d_gates.reshape(-1, d_gates.shape[2])
    found = {
        "in": flat.T @ d_flat,
        "in_bias": d_flat.sum(axis=0),
        "state": np.stack((ahead[1], back[1])),
        "attend": np.einsum("tw,twk->k", d_attend, states),
        "out": d_score @ keep["pooled"],
        "out_bias": d_score.sum(keepdims=True),
    }
    return found, (d_flat @ p["in"].T).reshape(x.shape)


def word_inputs(p: Params, words: Words, a: int, b: int) -> np.ndarray:
    """Inputs of words ``a`` to ``b``, and a row of zeros after them."""
    x = np.zeros((b - a + 1, WORD_SIZE + TRIPLE_SIZE), np.float32)
    if b > a:
        x[:-1, :WORD_SIZE] = p["words"][words.words[a:b]]
        x[:-1, WORD_SIZE:] = words.triple_means(p["triples"], a, b)
    return x


def score_windows(p: Params, words: Words, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Score (before the sigmoid) of each window; ``start`` must ascend."""
    scores = np.empty(len(start), np.float32)
    step = CHUNK_WORDS // STRIDE
    for i in range(0, len(start), step):
        s, n = start[i : i + step], length[i : i + step]
        a, b = int(s[0]), int((s + n).max())
        gates = gate_inputs(p, word_inputs(p, words, a, b))
        steps = np.arange(max(1, int(n.max())))[:, None]
        scores[i : i + step] = forward(p, gates[np.where(steps < n, s - a + steps, b - a)], n)
    return scores


def score_texts(p: Params, texts: list[bytes]) -> np.ndarray:
    """Score from 0 to 1 of each whole text; one without words scores 0."""
    words = Words(texts)
    start, length, text = windows_of(words.bounds)
    worst = np.full(len(texts), -np.inf, np.float32)
    np.maximum.at(worst, text, score_windows(p, words, start, length))
    return np.where(np.diff(words.bounds) > 0, _sigmoid(worst.astype(np.float64)), 0.0)


def train(texts: list[bytes], toxic: np.ndarray, updates: int = 144, batch: int = 256, rate: float = 0.01, seed: int = 5) -> Params:
    """Fit the network to texts and their labels (0 or 1), in passes until ``updates`` are made."""
    p, rng = new_params(seed), np.random.default_rng(seed)
    words = Words(texts)
    if not len(words.starts):
        return p
    start, length, text = windows_of(words.bounds)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    done = 0
    while done < updates:
        scores = score_windows(p, words, start, length)
        by_score = np.lexsort((scores, text))
        worst = by_score[first[1:] - 1]
        other = first[:-1] + (rng.random(len(texts)) * np.diff(first)).astype(np.int64)
        # Any window of a clean text is clean; of a toxic one, the worst is
        # taken to be toxic. At first, no score tells the worst.
        clean = toxic == 0
        chosen = np.concatenate((worst if done else other, other[clean]))
        label = np.concatenate((toxic, toxic[clean])).astype(np.float32)
        order = rng.permutation(len(chosen))
        for i in range(0, len(order), batch):
            pick = order[i : i + batch]
            s, n = start[chosen[pick]], length[chosen[pick]]
            steps = np.arange(WINDOW)[:, None]
            flat = np.where(steps < n, s + steps, 0).T[steps.T < n[:, None]]
            x = np.zeros((WINDOW, len(pick), WORD_SIZE + TRIPLE_SIZE), np.float32)
            of_window, at = np.nonzero(steps.T < n[:, None])
            if not len(flat):
                continue
            x[at, of_window, :WORD_SIZE] = p["words"][words.words[flat]]
            size = words.lengths[flat]
            spread = np.repeat(words.starts[flat] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            rows = words.triples[spread]
            x[at, of_window, WORD_SIZE:] = np.add.reduceat(p["triples"][rows], np.cumsum(size) - size) / size[:, None]
            keep: dict = {}
            guess = _sigmoid(forward(p, gate_inputs(p, x), n, keep))
            found, d_x = gradients(p, x, n, ((guess - label[pick]) / len(pick)).astype(np.float32), keep)
            d_word = d_x[at, of_window]
            d_triple = np.repeat(d_word[:, WORD_SIZE:] / size[:, None], size, axis=0)
            for name, row, d in (("words", words.words[flat], d_word[:, :WORD_SIZE]), ("triples", rows, d_triple)):
                found[name] = np.stack([np.bincount(row, d[:, j], len(p[name])) for j in range(d.shape[1])], axis=1)
            done += 1
            for name, g in found.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                scale = rate * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
                p[name] -= (scale * mean[name] / (np.sqrt(square[name]) + 1e-7)).astype(np.float32)
    return p


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, seed: int = 5) -> Params:
    """Train on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. At most ``sample_texts`` whole texts of each class are used,
    those whose ids have the smallest seeded hash. Without labels the
    network stays as it was drawn.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    some = sample_per_class(known, "toxic", F.xxhash64("doc_id", F.lit(seed)), sample_texts)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Two classes of at most ``sample_texts`` rows each.
    rows = texts.join(F.broadcast(some), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy(), seed=seed)


def toxicity(text: Column, params: Params) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts, held = [], []
            size = 0
            for value in batch:
                held.append(value.as_py())
                size += len(held[-1])
                if size > 1 << 20:
                    parts.append(score_texts(params, held))
                    held, size = [], 0
            if held:
                parts.append(score_texts(params, held))
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.coalesce(text, F.lit("")).cast("binary"))
