"""Classification of free text by a dictionary of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.rules import without_accents


def resolve_names(texts: DataFrame, names: DataFrame, text: str, name: str, value: str) -> DataFrame:
    """``texts`` with ``match`` and ``value``: the dictionary value of each text by the first rule
    that fits. 'exact': it equals a name; 'accents': it does without diacritics; 'contained': one or
    more of its words, without diacritics, are a name; else 'none', with a NULL value.

    Of several names the longest counts, then the smallest value. Contained names are found by
    joining the runs of words of a text, up to the words of the longest name, with the names, so
    the work grows with the texts and not with texts times names. ``text`` must be distinct."""
    exact = names.groupBy(F.col(name).alias(text)).agg(F.min(value).alias("__exact"))
    plain = names.groupBy(without_accents(name).alias("__plain")).agg(F.min(value).alias("__value"))
    longest = names.agg(F.max(F.size(F.split(name, " ")))).first()[0] or 0
    words = texts.select(text, F.split(without_accents(text), " ").alias("__words"))
    runs = words.select(text, F.size("__words").alias("__all"), F.explode(F.expr(
        f"flatten(transform(sequence(1, least({longest}, size(__words))), n -> transform("
        "sequence(1, size(__words) - n + 1), i -> struct(n AS n, array_join(slice(__words, i, n), ' ') AS plain))))"
    ) if longest else F.expr("array(struct(0 AS n, '' AS plain))")).alias("__run"))
    found = runs.select(text, (F.col("__run.n") == F.col("__all")).alias("__whole"), F.col("__run.plain").alias("__plain"))
    found = found.join(plain, "__plain").groupBy(text).agg(
        F.min(F.struct(-F.length("__plain"), "__value", "__whole")).alias("__best"))
    out = texts.join(exact, text, "left").join(found, text, "left")
    match = (F.when(F.col("__exact").isNotNull(), "exact").when(F.col("__best.__whole"), "accents")
             .when(F.col("__best").isNotNull(), "contained").otherwise("none"))
    return out.select(*texts.columns, match.alias("match"), F.coalesce("__exact", "__best.__value").alias(value))
