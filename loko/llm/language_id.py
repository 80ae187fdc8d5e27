"""Language identification by prediction by partial matching.

For every language a tree of byte contexts is grown from sample texts: a
context is kept at each order up to ``ORDER`` if it was seen often enough, and
an escape probability leads from a context to the next shorter one for bytes
that it has not seen. The statistics are then frozen, so the exact code length
of a byte in its longest known context is a number that can be looked up. A text gets the
language whose tree encodes the whole of it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.llm.tables import sample_per_class

#: Longest context, in bytes.
ORDER = 3
#: Texts sampled per language to grow its tree.
SAMPLE_TEXTS = 600
#: Times a context of two or more bytes must occur to become a node of a tree.
LEAST_SEEN = 12


def _folded() -> np.ndarray:
    """Bytes as the trees see them: A-Z as a-z, all other ASCII but letters as one space."""
    table = np.arange(256, dtype=np.int64)
    table[:128] = 32
    for c in range(ord("a"), ord("z") + 1):
        table[c] = table[c - 32] = c
    return table


#: Symbols 0 (no letter), 1-26 (a-z) and 27-154 (bytes of other letters).
SYMBOL = np.unique(_folded(), return_inverse=True)[1].astype(np.int32)
SYMBOLS = int(SYMBOL.max()) + 1


def _contexts(symbols: np.ndarray, order: int) -> np.ndarray:
    """Number of the ``order`` symbols before each position from ``ORDER`` on."""
    code = np.zeros(len(symbols) - ORDER, np.int64)
    for back in range(order, 0, -1):
        code = code * SYMBOLS + symbols[ORDER - back : len(symbols) - back]
    return code


def count_contexts(texts: list[bytes], least: int = LEAST_SEEN) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per order the codes of context and next symbol, and how often each was seen."""
    pad = b" " * ORDER
    symbols = SYMBOL[np.frombuffer(pad + pad.join(texts) + pad, np.uint8)]
    levels = []
    for order in range(ORDER + 1):
        context = _contexts(symbols, order)
        codes, seen = np.unique(context * SYMBOLS + symbols[ORDER:], return_counts=True)
        if order > 1:
            nodes, place = np.unique(codes // SYMBOLS, return_inverse=True)
            often = np.bincount(place, weights=seen)[place] >= least
            codes, seen = codes[often], seen[often]
        levels.append((codes, seen))
    return levels


@dataclass
class Trees:
    """Frozen trees of all languages as look-up tables.

    ``node`` maps each context of ``ORDER`` symbols to the row of its longest
    suffix that some language knows; ``bits[row, symbol]`` holds the code
    length of the symbol there in every language.
    """

    languages: list[str]
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        total = np.zeros(len(self.languages))
        symbols = SYMBOL[np.frombuffer(b" " * ORDER + text, np.uint8)]
        for i in range(0, len(text), 1 << 15):
            part = symbols[i : i + (1 << 15) + ORDER]
            context = (part[:-3] * SYMBOLS + part[1:-2]) * SYMBOLS + part[2:-1]
            total += self.bits.take(self.node[context] * SYMBOLS + part[3:], axis=0).sum(axis=0, dtype=np.float64)
        return total


def freeze(counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Trees:
    """Code lengths of all languages from their counts.

    In a context with ``n`` symbols seen, ``d`` of them distinct, a seen
    symbol has probability ``count / (n + d)`` and the escape ``d / (n + d)``;
    below the empty context all symbols are equally likely.
    """
    languages = sorted(counts)
    known = [np.unique(np.concatenate([counts[x][k][0] for x in languages]) // SYMBOLS) for k in range(ORDER + 1)]
    # Rows: the empty context, then every known context by order.
    first = np.concatenate(([0], np.cumsum([len(k) for k in known])))
    rows = int(first[-1])
    bits = np.zeros((rows, SYMBOLS, len(languages)), np.float32)
    node = np.zeros(1, np.int32)
    for order in range(ORDER + 1):
        if order:
            # A context continues the row of its suffix, unless it has its own.
            node = np.tile(node, SYMBOLS)
        parents = node[known[order]]
        for i, language in enumerate(languages):
            codes, seen = counts[language][order]
            row = np.searchsorted(known[order], codes // SYMBOLS)
            total = np.bincount(row, weights=seen, minlength=len(known[order]))
            kinds = np.bincount(row, minlength=len(known[order]))
            shorter = bits[parents, :, i] if order else np.full((1, SYMBOLS), np.log2(SYMBOLS), np.float32)
            with np.errstate(divide="ignore"):
                escape = np.where(kinds > 0, np.log2(total + kinds) - np.log2(np.maximum(kinds, 1)), 0.0)
            lengths = shorter + escape[:, None]
            lengths[row, codes % SYMBOLS] = np.log2((total + kinds)[row]) - np.log2(seen)
            bits[first[order] : first[order + 1], :, i] = lengths
        node[known[order]] = first[order] + np.arange(len(known[order]))
    return Trees(languages, node.astype(np.int32), bits.reshape(rows * SYMBOLS, len(languages)))


def learn_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, seed: int = 11) -> Trees:
    """Grow the trees from the columns ``text`` and ``lang``; rows lacking either are left out.

    At most ``sample_texts`` whole texts of each language are used, those with
    the smallest seeded hash. Each language's tree grows in a task of its own.
    """
    texts = labelled.where("text is not null and lang is not null").select("lang", F.col("text").cast("binary").alias("text"))
    some = sample_per_class(texts, "lang", F.xxhash64("text", F.lit(seed)), sample_texts)

    def grow(texts: pd.DataFrame) -> pd.DataFrame:
        levels = count_contexts(list(texts["text"]))
        return pd.DataFrame(
            {
                "lang": texts["lang"].iloc[0],
                "level": range(len(levels)),
                "codes": [codes.astype("<i8").tobytes() for codes, _ in levels],
                "seen": [seen.astype("<i8").tobytes() for _, seen in levels],
            }
        )

    grown = some.select("lang", "text").groupBy("lang").applyInPandas(grow, "lang string, level int, codes binary, seen binary")
    counts: dict[str, list] = {}
    for row in sorted(grown.collect(), key=lambda r: (r.lang, r.level)):
        level = tuple(np.frombuffer(bytes(x), "<i8") for x in (row.codes, row.seen))
        counts.setdefault(row.lang, []).append(level)
    return freeze(counts)


def identify_language(text: Column, trees: Trees) -> Column:
    """Struct of ``lang`` and ``score`` for each text.

    ``score`` is the language's share of probability if all are equally
    likely at first. Null texts and texts without a letter are ``und`` with
    score 0, as is every text when the trees know no language.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores = [], []
            for value in batch:
                if not value.is_valid or not trees.languages:
                    names.append("und")
                    scores.append(0.0)
                    continue
                bits = trees.code_lengths(value.as_py())
                i = int(np.argmin(bits))
                names.append(trees.languages[i])
                scores.append(float(1 / np.exp2(np.maximum(bits[i] - bits, -1000)).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return best(F.when(text.rlike(r"\p{L}"), text).cast("binary"))
