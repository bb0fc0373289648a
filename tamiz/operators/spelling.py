"""Likely misspellings: rare values that are one slip away from a more frequent one."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.rules import plain_text, without_accents
from tamiz.operators.profile import value_counts
from tamiz.session import cut_lineage

# Two polynomial hashes, each a base and a prime below 2^31, that together name a form.
_HASHES = ((1_000_003, 2_147_483_647), (69_069_069, 2_147_483_629))
# Forms sent to Spark at a time.
_BLOCK = 200_000


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out


def _forms(batches):
    """The text and its forms with one character left out, no digit: a hash of the form, the place of the
    character (0: none left out), its code point and whether a digit follows it.

    Sums over the characters before and after a place give its hash, so the work grows with the
    length of a text and not with its square."""
    import pyarrow as pa
    names = ["id", "form", "place", "letter", "digit_next"]
    for batch in batches:
        texts = batch.column("plain").to_pylist()
        powers = [_powers(b, p, max(map(len, texts), default=0)) for b, p in _HASHES]
        block, size = [], 0
        for row, text in zip(batch.column("id").to_pylist(), texts):
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
            digit = np.fromiter(map(str.isdecimal, text), bool, len(text))
            form = np.zeros(len(text) + 1, np.int64)
            for (base, prime), power in zip(_HASHES, powers):
                before = np.concatenate([[0], np.cumsum((codes + 1) * power[:len(text)] % prime)])
                after = np.concatenate([[0], before[-1] - before[1:]])
                before = np.concatenate([before[-1:], before[:-1]])
                form = (form << 31) + (before % prime * base + after) % prime
            keep = np.flatnonzero(np.concatenate([[True], ~digit]))
            block.append((np.full(len(keep), row), form[keep], keep, np.concatenate([[0], codes])[keep],
                          np.concatenate([[False], digit[1:], [False]])[keep]))
            size += len(keep)
            if size >= _BLOCK:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*block)], names=names)
                block, size = [], 0
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*block)], names=names)


def _sharing_a_half(values: DataFrame) -> DataFrame:
    """The values that can be like a more or a less frequent one.

    One slip leaves the first or the last (n - 1) div 2 characters as they are, n being the length of the
    shorter text. A value is compared as the shorter and as the longer one."""
    half = "(n - 1) div 2"
    keys = values.select("id", "column_name", "cases", "plain", F.explode(F.expr(
        "filter(array(length(plain), length(plain) - 1), n -> n > 0)")).alias("n"))
    keys = keys.select("id", "column_name", "cases", "n", F.posexplode(F.array(
        F.xxhash64(F.expr(f"left(plain, {half})")), F.xxhash64(F.expr(f"right(plain, {half})")))).alias("side", "half"))
    group = ["column_name", "n", "side", "half"]
    mixed = keys.groupBy(*group).agg(F.min("cases").alias("least"), F.max("cases").alias("most")).where("least < most")
    return values.join(keys.join(mixed, group, "left_semi").select("id").distinct(), "id", "left_semi")


def suggestions(df: DataFrame, columns: Sequence[str], shortest: int = 4) -> DataFrame:
    """One row per column and value that is like a more frequent value of the same column.

    Values are compared in lower case with '_' as a space and single spaces; shorter ones than
    ``shortest`` and NULLs are left out. Two are alike when, without diacritics, they are equal or one
    character was added, dropped, replaced or swapped with its neighbour, and no digit is concerned.
    The suggestion is the most frequent like value (ties: the first in code-point order).

    Alike values share a form with at most one character left out, so an equality join on hashes of
    these forms finds them; the texts of the pairs found are then compared. Only counted distinct
    values are joined, never rows."""
    # Counted first as written, so that each spelling is normalised once.
    written = value_counts(df, columns, keep_null=False).withColumn("value", plain_text(F.translate("value", "_", " ")))
    counted = written.where(F.length("value") >= shortest).groupBy("column_name", "value").agg(F.sum("cases").alias("cases"))
    counted = counted.withColumn("plain", without_accents("value")).where(F.length("plain") > 0)
    # The ids must stay the same in every later step.
    counted = cut_lineage(counted.withColumn("id", F.monotonically_increasing_id()))
    near = _sharing_a_half(counted)
    forms = near.select("id", "plain").mapInArrow(_forms, "id long, form long, place long, letter long, digit_next boolean")
    forms = cut_lineage(forms.join(counted.select("id", "column_name", "cases"), "id"))
    usual = forms.select("column_name", "form", *[F.col(c).alias(f"other_{c}") for c in ("id", "cases", "place", "letter", "digit_next")])
    # Equal texts are found by their whole form alone.
    one_of_two = (F.col("place") == 0) | (F.col("other_place") == 0) | (
        (F.col("place") == F.col("other_place")) & (F.col("letter") != F.col("other_letter")))
    # Neighbours swapped: the same character was left out at places next to each other.
    digit_passed = F.when(F.col("place") < F.col("other_place"), F.col("digit_next")).otherwise(F.col("other_digit_next"))
    swapped = (F.abs(F.col("place") - F.col("other_place")) == 1) & (F.col("letter") == F.col("other_letter")) & ~digit_passed
    pairs = forms.join(usual, ["column_name", "form"]).where((F.col("other_cases") > F.col("cases")) & (one_of_two | swapped))
    pairs = pairs.select("id", "place", "other_id", "other_place")
    texts = counted.select("id", "column_name", "value", "cases", "plain")
    others = counted.select(F.col("id").alias("other_id"), F.col("value").alias("suggestion"),
                            F.col("cases").alias("suggestion_cases"), F.col("plain").alias("other_plain"))
    same_form = F.expr("if(place = 0, plain, overlay(plain PLACING '' FROM int(place) FOR 1)) = "
                       "if(other_place = 0, other_plain, overlay(other_plain PLACING '' FROM int(other_place) FOR 1))")
    found = pairs.join(texts, "id").join(others, "other_id").where(same_form)
    best = found.groupBy("id").agg(
        F.first("column_name").alias("column_name"), F.first("value").alias("value"), F.first("cases").alias("cases"),
        F.min(F.struct((-F.col("suggestion_cases")).alias("fewer"), "suggestion")).alias("best"))
    return best.select("column_name", "value", "cases", "best.suggestion", (-F.col("best.fewer")).alias("suggestion_cases"))
