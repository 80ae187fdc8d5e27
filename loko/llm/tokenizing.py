"""Token ids of whole texts, from a tokenizer file of the tokenizers library.

Byte-level tokenizers cut a text into short pieces and encode each piece on
its own. Corpora repeat their pieces, so each worker remembers the ids of the
pieces it has met; the library encodes the rest, and every text that holds one
of the file's added tokens, such as an end marker.
"""

from __future__ import annotations

import os
import re

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words remembered per worker; at this number the memory starts afresh.
REMEMBERED = 600_000
#: How the byte-level tokenizer cuts a text.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space whose pieces do not end where a space begins.
WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Bytes that print stand for themselves; the others take the letters from
    code point 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Little-endian 32-bit ids of what stands between two spaces, the first space included.

    A word with a comma or other signs is put together from its pieces.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode_piece = tokenizer.model.tokenize
        self.letters = byte_letters()
        self.others: dict[str, bytes] = {}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def forget(self) -> None:
        self.clear()
        self.others.clear()

    def other(self, piece: str) -> bytes:
        """Ids of a piece that is not a space and letters."""
        ids = self.others.get(piece)
        if ids is None:
            ids = self.others[piece] = self.piece(piece)
        return ids

    def piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() and piece.isalpha() else piece.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[t.id] for t in self.encode_piece(letters)])

    def pieces(self, text: str) -> bytes:
        """Ids of any text, cut into pieces by the full pattern."""
        return b"".join(
            [self[p[1:]] if p[0] == " " and p[1:].isalpha() else self.other(p) for p in PIECE.findall(text)]
        )

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.piece(" " + word)
        elif word[:-1].isalpha() and word[-1] in ".,":
            ids = self[word[:-1]] + self.other(word[-1])
        else:
            ids = self.pieces(" " + word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts to little-endian 32-bit ids, with no special tokens but those in the text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordIds(self.tokenizer)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(content in text for content in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) + len(self.words.others) > REMEMBERED:
            self.words.forget()
        if WIDE_SPACE.search(text):
            return self.words.pieces(text)
        first, *rest = text.split(" ")
        # The first word has no space before it.
        return self.words.pieces(first) + b"".join(map(self.words.__getitem__, rest))


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer definition."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = TextEncoder(definition)
    return _ENCODERS[definition]


def default_folder() -> str:
    """The folder of tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


def read_definition(path: str) -> str:
    """A tokenizer's definition, read once by the caller so executors need no local file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
