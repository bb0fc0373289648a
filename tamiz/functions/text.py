"""Text cleaning expressions. Every helper maps Column -> Column and stays inside codegen."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace defines it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, NEL (\x85) and every Unicode space separator (category Z,
# which holds the no-break space \xa0).
UNICODE_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
# The same set without CR and LF, for rules that keep line breaks.
UNICODE_SPACE_NO_BREAK = r"[\t\x{0B}\f\x{1C}-\x{1F}\x{85}\p{Z}]"
# Decimal literal: optional sign, digits, optional fraction.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Decimal literal that may also carry an exponent.
DECIMAL_LITERAL_EXP = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col_(c), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def lower_strip(c: str | Column) -> Column:
    """Lower-case, then strip Unicode whitespace."""
    return strip(F.lower(col_(c)))


def spaces_to_blank(c: str | Column) -> Column:
    """Each whitespace character except CR and LF becomes one ASCII space; runs are kept."""
    return F.regexp_replace(col_(c), UNICODE_SPACE_NO_BREAK, " ")


def fold_tokens(c: str | Column, tokens: Iterable[str], to: str | None, null_too: bool = True) -> Column:
    """Values equal to one of ``tokens`` (and NULL when ``null_too``) become ``to``."""
    c = col_(c)
    hit = c.isin(list(tokens))
    if null_too:
        hit = c.isNull() | hit
    return F.when(hit, F.lit(to)).otherwise(c)


def _map_literal(mapping: Mapping[str, object]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement; values absent from ``mapping`` pass through unchanged."""
    c = col_(c)
    return F.coalesce(F.try_element_at(_map_literal(mapping), c), c)


def map_values(c: str | Column, mapping: Mapping[str, object]) -> Column:
    """Typed lookup; values absent from ``mapping`` (and NULL) become NULL."""
    c = col_(c)
    return F.when(c.isNotNull(), F.try_element_at(_map_literal(mapping), c))


def replace_chars(c: str | Column, chars: str, to: str) -> Column:
    """Every character in ``chars`` becomes ``to`` (one for one)."""
    return F.translate(col_(c), chars, to * len(chars))


def is_decimal(c: str | Column, exponent: bool = False) -> Column:
    """True when the text is a decimal literal; NULL stays NULL."""
    return col_(c).rlike(DECIMAL_LITERAL_EXP if exponent else DECIMAL_LITERAL)


def parse_decimal(c: str | Column, exponent: bool = False) -> Column:
    """The number a decimal literal denotes; any other text gives NULL."""
    c = col_(c)
    return F.when(is_decimal(c, exponent), c.try_cast("double"))


def to_flag(c: str | Column) -> Column:
    """Boolean truth as 0/1, missing as 0."""
    return F.coalesce(col_(c).cast("int"), F.lit(0))


def to_number(c: str | Column, aliases: dict[str, float] | None = None) -> Column:
    """Text to a number: stripped word aliases first (compared ignoring case, e.g. 'NO' -> 0),
    then decimal literals; junk and NULL give NULL."""
    v = strip(col_(c))
    expr = None
    for word, num in (aliases or {}).items():
        hit = F.lower(v) == word.lower()
        expr = F.when(hit, F.lit(float(num))) if expr is None else expr.when(hit, F.lit(float(num)))
    number = parse_decimal(v, exponent=True)
    return number if expr is None else expr.otherwise(number)


# Text read as true or false by ``truth_flag``.
TRUE_WORDS = ["true", "si", "sí", "yes", "1"]
FALSE_WORDS = ["false", "no", "0"]


def truth_flag(c: str | Column) -> Column:
    """Boolean, numeric or text truth values as 0/1; missing and unknown text give 0."""
    v = lower_strip(col_(c).cast("string"))
    return F.when(v.isin(TRUE_WORDS) | (v.try_cast("double") == 1), F.lit(1)).otherwise(F.lit(0))


def is_informative(c: str | Column, negatives: Iterable[str]) -> Column:
    """Present and, lower-cased and stripped, not one of the negative tokens."""
    v = lower_strip(c)
    return v.isNotNull() & ~v.isin([n.lower() for n in negatives])


def impute_label(label: str | Column, evidence: Column, yes: str, no: str) -> Column:
    """A missing label becomes ``yes`` when the evidence holds, else ``no``; recorded
    labels never change."""
    return F.coalesce(col_(label), F.when(F.coalesce(evidence, F.lit(False)), F.lit(yes)).otherwise(F.lit(no)))
