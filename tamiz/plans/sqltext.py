"""Text building blocks for the reference SQL (DuckDB dialect) that tests compare jobs with."""

from __future__ import annotations

# Unicode whitespace as in tamiz.functions.text, written for RE2.
WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]"
WS_NO_BREAK = r"[\t\x{0B}\f\x{1C}-\x{1F}\x{85}\pZ]"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DECIMAL_EXP = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def lower_strip(x: str) -> str:
    return strip(f"lower({x})")


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def long_text(table: str, cols, where: str = "") -> str:
    """UNION ALL of (column_name, value as text) over the listed columns."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}{where}"
        for c in cols)
