"""Tokenisers, all built from JVM string functions.

Three token forms are used across the analytics and are kept apart on
purpose, because they count different things:

* word tokens: lower-cased text split on every character that is not a
  letter, digit or underscore, so ``#ClimateDenial,`` yields ``climatedenial``;
* space tokens: text split on runs of white space, keeping ``#`` and
  punctuation, so substring tests such as ``#environment`` work per token;
* legacy tokens: the bracketed printed row with ``#`` removed, split on
  single spaces and case kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of word tokens: anything but a Unicode letter, digit or underscore.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"
# Separator of space tokens: one or more Unicode white-space characters,
# counting the information separators U+001C to U+001F as white space too.
SPACE_SEPARATOR = r"(?U)[\s\x1c-\x1f]+"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens; may hold empty strings at the edges."""
    return F.split(F.lower(text), WORD_SEPARATOR)


def space_tokens(text: Column, lower: bool = True) -> Column:
    """White-space separated tokens, empty ones removed; null for null text."""
    source = F.lower(text) if lower else text
    return F.array_remove(F.split(source, SPACE_SEPARATOR), "")


def legacy_tokens(text: Column) -> Column:
    """Tokens of the printed row ``[text]`` with ``#`` removed, split on single spaces."""
    printed = F.concat(F.lit("["), F.coalesce(text, F.lit("null")), F.lit("]"))
    return F.split(F.regexp_replace(printed, "#", ""), " ")


def has_any_term(tokens: Column, terms: list[str]) -> Column:
    """True when some token equals one of ``terms``; false for no terms or null tokens."""
    if not terms:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in terms])), F.lit(False))


def contains_any(token: Column, needles: list[str]) -> Column:
    """True when the token contains any needle as a substring."""
    if not needles:
        return F.lit(False)
    cond = None
    for needle in needles:
        c = token.contains(needle)
        cond = c if cond is None else (cond | c)
    return cond
