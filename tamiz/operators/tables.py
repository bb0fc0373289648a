"""Rule-checked table maintenance as set-based batch operators.

A snapshot and a batch go in; per-row outcomes and a new snapshot come out. Plain Parquet has
no transactions, so every write goes to a new location and an input is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tamiz.operators.ordering import sequence_number


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Primary-key check: key values (NULLs equal) that have a NULL part or repeat, with
    their row count and the reason ('null_key' first, else 'repeated')."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    reason = F.when(any_null(key), F.lit("null_key")).when(F.col("row_count") > 1, F.lit("repeated"))
    return counts.withColumn("reason", reason).where(F.col("reason").isNotNull())


def lookup(df: DataFrame, col: str, value, columns: Sequence[str], ignore_case: bool = False
           ) -> tuple[DataFrame, Observation]:
    """Rows whose ``col`` equals ``value`` and an observation of how many matched (filled
    in when the result is computed). Exact text match unless ``ignore_case``."""
    c = F.col(col)
    cond = (F.collate(c, "UTF8_LCASE") == F.lit(value)) if ignore_case else (c == F.lit(value))
    obs = Observation("matches")
    out = df.where(cond).select(*columns).observe(obs, F.count(F.lit(1)).alias("matches"))
    return out, obs


def most_frequent(df: DataFrame, col: str):
    """The most frequent non-null value of ``col`` (ties: smallest value)."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc(col)).limit(1).first())
    return None if row is None else row[col]


def validated_insert(batch: DataFrame, snapshot: DataFrame, key: str, required: Sequence[str],
                     order: Sequence[Column], id_col: str) -> DataFrame:
    """Judge a batch of insert requests as if applied one at a time in ``order``.

    outcome is 'missing_required' when a required field is NULL, else 'already_registered'
    when the key is in the snapshot or was inserted by an earlier request, else 'inserted'.
    The earliest valid request per key wins; finding it is a partial aggregate, so a key
    with very many requests does not gather in one task.
    """
    existing = snapshot.select(F.col(key).alias("__k")).distinct()
    missing = any_null(required)
    valid = batch.where(~missing)
    fresh = valid.join(existing, valid[key] == F.col("__k"), "left_anti")
    order_struct = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                            F.col(id_col).alias("__id"))
    winners = fresh.groupBy(key).agg(F.min(order_struct).alias("__first"))
    winners = winners.select(F.col("__first.__id").alias("__winner"))
    judged = batch.join(winners, batch[id_col] == F.col("__winner"), "left")
    outcome = (F.when(missing, F.lit("missing_required"))
               .when(F.col("__winner").isNotNull(), F.lit("inserted"))
               .otherwise(F.lit("already_registered")))
    return judged.withColumn("outcome", outcome).drop("__winner")


def guarded_delete(requests: DataFrame, parents: DataFrame, children: DataFrame, key: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Delete requested parent keys only when no child row references them.

    Returns (outcomes, new parents): outcome is 'blocked' when a child exists (checked
    first), 'deleted' when the parent exists, else 'not_found'; exact key match.
    """
    req = requests.select(key).distinct()
    child_keys = children.select(F.col(key).alias("__c")).distinct()
    parent_keys = parents.select(F.col(key).alias("__p")).distinct()
    flagged = (req.join(child_keys, req[key] == F.col("__c"), "left")
               .join(parent_keys, req[key] == F.col("__p"), "left"))
    outcome = (F.when(F.col("__c").isNotNull(), F.lit("blocked"))
               .when(F.col("__p").isNotNull(), F.lit("deleted")).otherwise(F.lit("not_found")))
    outcomes = flagged.select(key, outcome.alias("outcome"))
    deleted = outcomes.where(F.col("outcome") == "deleted").select(key)
    remaining = parents.join(deleted, key, "left_anti")
    return outcomes, remaining


def audit_rows(inserted: DataFrame, order: Sequence[Column], copy: Sequence[str], actor: str,
               at, action: str, start: int = 1, id_col: str = "log_id") -> DataFrame:
    """One audit row per inserted row: a gap-free running id from ``start`` in ``order``,
    the copied columns, the actor, the action time and the action."""
    numbered = sequence_number(inserted.select(*copy, *[c for c in inserted.columns if c not in copy]),
                               order, id_col, start=start)
    return numbered.select(id_col, *copy, F.lit(actor).alias("usuario_accion"),
                           F.lit(at).cast("timestamp_ntz").alias("fecha_accion"),
                           F.lit(action).alias("accion"))
