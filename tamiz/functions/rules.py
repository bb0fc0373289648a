"""Ordered rules on text, held as data: the first rule that fits names the group."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.functions.text import UNICODE_SPACE, col_
from tamiz.operators.columns import categorize

_FITS = {"equals": lambda text, word: text == word, "starts": lambda text, word: text.startswith(word),
         "contains": lambda text, word: text.contains(word)}

# Letters that are a plain letter with marks, and that letter.
_MARKED = {chr(i): unicodedata.normalize("NFD", chr(i))[0] for i in range(0xC0, 0x2000)
           if len(unicodedata.normalize("NFD", chr(i))) > 1}


def plain_text(c: str | Column) -> Column:
    """Lower case, each run of Unicode white space one space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), rf"{UNICODE_SPACE}+", " "))


def without_accents(c: str | Column) -> Column:
    """Letters without their diacritics; ñ becomes n."""
    return F.regexp_replace(F.translate(col_(c), "".join(_MARKED), "".join(_MARKED.values())), r"\p{M}", "")


@dataclass(frozen=True)
class Rules:
    """How a column is regrouped: ``groups`` are (words, label) in the order in which they are
    tried; a word must equal, start or be contained in the text, as ``how`` says. Missing values
    get the label ``missing`` before any rule, or are treated like other text if that is None."""
    column: str
    how: str
    groups: Sequence[tuple[Sequence[str], object]]
    other: object
    missing: object = None

    def label(self, missing_words: Sequence[str] = ()) -> Column:
        text, fits, rules = plain_text(self.column), _FITS[self.how], []
        if self.missing is not None:
            rules.append((text.isNull() | text.isin(list(missing_words)), self.missing))
        rules += [(fits(text, F.lit(word)), label) for words, label in self.groups for word in words]
        return categorize(rules, self.other)
