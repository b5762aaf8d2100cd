"""Accent removal as plain Spark string expressions.

Removing accents means: decompose each character canonically (NFD) and delete
every nonspacing mark (Unicode category Mn).  Spark has no Unicode normaliser,
so the decomposition is precomputed on the driver from Python's Unicode
database and expressed with ``translate`` and ``regexp_replace``:

* characters whose decomposition minus marks is one other character go
  through one ``translate`` table;
* the few characters that decompose into two or more non-mark characters are
  replaced one by one, but only in rows that hold one of them;
* Hangul syllables decompose by an arithmetic rule into two or three jamo;
  that rule is applied block by block, again only in rows that hold Hangul;
* finally every Mn character is deleted, using a character class generated
  from the same database, so the result does not depend on the JVM's Unicode
  version (a quick category test in front keeps that class cheap).

All tables are generated from ``unicodedata``, never written by hand.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

HANGUL_FIRST = 0xAC00
HANGUL_LAST = 0xD7A3
JAMO_L, JAMO_V, JAMO_T = 0x1100, 0x1161, 0x11A7
COUNT_V, COUNT_T = 21, 28
BLOCK_L = COUNT_V * COUNT_T  # syllables sharing one leading consonant


def _skip(cp: int) -> bool:
    return 0xD800 <= cp <= 0xDFFF or HANGUL_FIRST <= cp <= HANGUL_LAST


def _strip(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", ch)
                   if unicodedata.category(c) != "Mn")


@functools.lru_cache(maxsize=1)
def decomposition_tables() -> tuple[str, str, tuple[tuple[str, str], ...], str]:
    """(translate-from, translate-to, multi-character replacements, Mn class)."""
    src, dst, multi, marks = [], [], [], []
    for cp in range(0x110000):
        if _skip(cp):
            continue
        ch = chr(cp)
        category = unicodedata.category(ch)
        if category == "Mn":
            marks.append(cp)
            continue
        mapping = unicodedata.decomposition(ch)
        if category == "Cn" or not mapping or mapping.startswith("<"):
            continue  # no canonical decomposition: NFD leaves it as it is
        stripped = _strip(ch)
        if stripped == ch:
            continue
        if len(stripped) == 1:
            src.append(ch)
            dst.append(stripped)
        else:
            multi.append((ch, stripped))
    return "".join(src), "".join(dst), tuple(multi), _char_class(marks)


def _char_class(code_points: list[int]) -> str:
    """A Java regex class of the given marks, as ranges behind a cheap category test.

    Testing a character against hundreds of ranges is slow, so the class is
    intersected with ``[\\p{Mn}\\p{Cn}]``: only characters the JVM sees as
    marks, or as unassigned in its older Unicode tables, reach the ranges.
    """
    parts, start, prev = [], None, None
    for cp in code_points + [-2]:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append(f"\\x{{{start:X}}}" if start == prev
                         else f"\\x{{{start:X}}}-\\x{{{prev:X}}}")
            start = prev = cp
    return "[[\\p{Mn}\\p{Cn}]&&[" + "".join(parts) + "]]"


def _guarded_class(code_points: list[int]) -> str:
    """A class of the given characters behind a test that skips everything below them."""
    ranges = _char_class(sorted(code_points))
    ranges = ranges[ranges.index("&&") + 2:-1]
    return f"[[^\\x00-\\x{{{min(code_points) - 1:X}}}]&&{ranges}]"


def _hangul_decompose(c: Column) -> Column:
    """Split every Hangul syllable into its jamo (leading, vowel, optional trailing)."""
    for lead in range(19):
        lo = HANGUL_FIRST + lead * BLOCK_L
        hi = lo + BLOCK_L - 1
        c = F.regexp_replace(c, f"([\\x{{{lo:X}}}-\\x{{{hi:X}}}])", chr(JAMO_L + lead) + "$1")
    all_syllables = "".join(chr(cp) for cp in range(HANGUL_FIRST, HANGUL_LAST + 1))
    no_lead = "".join(chr(HANGUL_FIRST + (cp - HANGUL_FIRST) % BLOCK_L)
                      for cp in range(HANGUL_FIRST, HANGUL_LAST + 1))
    c = F.translate(c, all_syllables, no_lead)
    for vowel in range(COUNT_V):
        lo = HANGUL_FIRST + vowel * COUNT_T
        hi = lo + COUNT_T - 1
        c = F.regexp_replace(c, f"([\\x{{{lo:X}}}-\\x{{{hi:X}}}])", chr(JAMO_V + vowel) + "$1")
    first_block = "".join(chr(HANGUL_FIRST + i) for i in range(BLOCK_L))
    trailing_only = "".join(chr(HANGUL_FIRST + i % COUNT_T) for i in range(BLOCK_L))
    c = F.translate(c, first_block, trailing_only)
    # The bare syllable stands for "no trailing consonant": it is deleted
    # (listed last in the source with no counterpart); the others become a jamo.
    trailing_src = "".join(chr(HANGUL_FIRST + t) for t in range(1, COUNT_T)) + chr(HANGUL_FIRST)
    trailing_dst = "".join(chr(JAMO_T + t) for t in range(1, COUNT_T))
    return F.translate(c, trailing_src, trailing_dst)


def accent_steps() -> list:
    """The accent removal as successive column rewrites (see :func:`apply_steps`)."""
    src, dst, multi, marks = decomposition_tables()
    multi_class = _guarded_class([ord(ch) for ch, _ in multi])
    hangul = f"[\\x{{{HANGUL_FIRST:X}}}-\\x{{{HANGUL_LAST:X}}}]"

    def multi_chars(c: Column) -> Column:
        replaced = c
        for ch, rep in multi:
            replaced = F.replace(replaced, F.lit(ch), F.lit(rep))
        return F.when(c.rlike(multi_class), replaced).otherwise(c)

    return [
        lambda c: F.translate(c, src, dst),
        multi_chars,
        lambda c: F.when(c.rlike(hangul), _hangul_decompose(c)).otherwise(c),
        lambda c: F.regexp_replace(c, marks, ""),
    ]


def strip_accents(c: Column) -> Column:
    """NFD, then delete nonspacing marks, as one expression.

    Inside one expression the guarded steps refer to their input several
    times; prefer :func:`moodmap.functions.text.apply_steps` with
    :func:`accent_steps` on a DataFrame, which evaluates each step once.
    """
    for step in accent_steps():
        c = step(c)
    return c
