"""Text helpers that stay inside Spark's JVM expressions.

The registry compares names the way its source database did under an
accent- and case-insensitive collation with trailing spaces ignored:
``'Inés'``, ``'ines'`` and ``'INES  '`` are one value, while a doubled inner
space or a leading space still makes a different value.

Rather than sorting or joining on a collated type (which falls back to sort
based aggregation and blocks hashing), every such comparison goes through
:func:`fold`, a plain string key built from ``rtrim``, ``translate`` and
``lower``. Plain keys hash, partition, and join like any other string.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Unicode blocks whose letters carry diacritics: Latin-1 to Latin Extended-B, and Latin Extended Additional.
ACCENTED = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
#: Marks that follow their letter, as in decomposed text.
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


@lru_cache(maxsize=1)
def accent_map() -> tuple[str, str]:
    """Letters with diacritics and their base letters, for ``translate``.

    Built by rule from Unicode decomposition: a letter whose canonical
    decomposition is one base letter plus combining marks maps to that base
    letter. Combining marks come last and map to nothing, which deletes them.
    """
    src, dst = [], []
    for cp in (cp for block in ACCENTED for cp in block):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src) + COMBINING_MARKS, "".join(dst)


def fold(col: Column | str) -> Column:
    """Comparison key that ignores case, accents and trailing spaces.

    Text whose characters are all single bytes has no accents and skips the
    letter-by-letter translation, which takes many times longer than the rest."""
    c = F.rtrim(F.col(col) if isinstance(col, str) else col)
    src, dst = accent_map()
    return F.lower(F.when(F.octet_length(c) == F.char_length(c), c).otherwise(F.translate(c, src, dst)))


def fold_sql(expression: str) -> str:
    """:func:`fold` as SQL text, for stored view definitions."""
    src, dst = accent_map()
    return f"lower(translate(rtrim({expression}), '{src}', '{dst}'))"


def fold_literal(value: str | None) -> str | None:
    """The :func:`fold` key of a Python string, computed the same way."""
    if value is None:
        return None
    src, dst = accent_map()
    letters = str.maketrans(src[:len(dst)], dst, src[len(dst):])
    return value.rstrip(" ").translate(letters).lower()


def zero_pad(col: Column, width: int) -> Column:
    """Left-pads a number's text with zeros to at least ``width`` digits.

    Unlike ``lpad``, longer values are kept whole instead of truncated, so
    padded codes never collide past ``10**width``.
    """
    text = col.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))

