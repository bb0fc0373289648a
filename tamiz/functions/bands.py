"""Binning expressions: labelled ladders, right-closed cuts and serial dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.functions.text import col_


def ladder(c: str | Column, upper_bounds: Sequence[float], labels: Sequence[str],
           exact: Sequence[tuple[float, str]] = ()) -> Column:
    """Open-ended ``<=`` ladder: the first bound the value does not exceed gives the label.

    ``labels`` has one more entry than ``upper_bounds``; the last takes everything above.
    ``exact`` pairs are tested first (e.g. an exact-zero band). NULL stays NULL.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("labels must have one entry more than upper_bounds")
    c = col_(c)
    expr = None
    for value, label in exact:
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(c <= bound, label) if expr is None else expr.when(c <= bound, label)
    return F.when(c.isNotNull(), expr.otherwise(labels[-1]))


def cut(c: str | Column, edges: Sequence[float | Column], labels: Sequence[object]) -> Column:
    """Right-closed bins ``(a, b]`` with the first closed on both sides; outside gives NULL.

    Edges may be literals or Columns (for fitted edges such as quantiles).
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    c = col_(c)
    lo = edges[0]
    expr = F.when((c >= lo) & (c <= edges[1]), F.lit(labels[0]))
    for i in range(1, len(labels)):
        expr = expr.when((c > edges[i]) & (c <= edges[i + 1]), F.lit(labels[i]))
    return expr


def serial_to_date(c: str | Column) -> Column:
    """Spreadsheet day serial to a date: 1899-12-30 plus the integer part in days. Serials before
    year 1 or after year 9999 give NULL."""
    c = col_(c)
    return F.when(c.between(-693593, 2958465), F.date_add(F.lit("1899-12-30").cast("date"), F.floor(c).cast("int")))
