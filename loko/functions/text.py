"""Text normalisation shared by header cleaning and name matching.

Spark has no Unicode decomposition function. Removing diacritics is done in
the JVM instead: precomposed Latin letters are mapped to their base letter
with ``translate`` (the mapping is derived from Unicode's own decompositions
when this module loads), and combining marks left in decomposed text are
removed with a regular expression.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_LATIN_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _accent_map() -> tuple[str, str]:
    """Every letter in the ranges whose decomposition is one base letter plus marks."""
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for code in range(lo, hi + 1):
            ch = chr(code)
            decomposed = unicodedata.normalize("NFD", ch)
            base = "".join(c for c in decomposed if not unicodedata.combining(c))
            if decomposed != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_map()


def strip_diacritics(text: Column) -> Column:
    """Base letters only: ``ā`` -> ``a``, ``Ō`` -> ``O``; null stays null."""
    return F.regexp_replace(F.translate(text, ACCENTED, UNACCENTED), "\\p{M}+", "")


# Characters dropped from typed names besides white space: the ʻokina and
# apostrophes (U+02BB, U+0027, U+2019, U+2018), hyphen, underscore and dot.
NAME_PUNCTUATION = "(?U)[\\sʻ'’‘\\-_.]"


def name_key(text: Column) -> Column:
    """Normal form of a typed name: no diacritics, ʻokina, apostrophes,
    white space, '-', '_' or '.', lower-cased. ``Kaʻimalu`` -> ``kaimalu``."""
    return F.lower(F.regexp_replace(strip_diacritics(text), NAME_PUNCTUATION, ""))
