"""Enrollment changes applied continuously under the lock rule (Structured Streaming).

Every micro-batch of arriving change files is one batch: it is rejected whole when any of
its changes would move a matched confirmed enrollment to another state; otherwise each
matched key takes its batch winner (latest changed_at, then largest change_id).

An applied batch writes only the keys it changes, to ``changed/batch=<id>``. Now and then one also
merges all changes so far into a whole state, ``state/v=<id>``; the current state is the last one
merged with the later changes on top. Each batch records its decision last, under
``decisions/batch=<id>``. A batch run again after a failure reads the same earlier state and
rewrites the same outputs, so restarts neither lose nor repeat changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamiz.plans.club import CHANGED, ENROLLMENT_COLUMNS, ENROLLMENT_KEY, forbidden
from tamiz.sources.tables import load_or_empty

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("dni_socio", T.LongType()),
    T.StructField("cod_clase", T.StringType()), T.StructField("nro_sesion", T.IntegerType()),
    T.StructField("id_membresia", T.StringType()), T.StructField("fecha_inscripcion", T.TimestampNTZType()),
    T.StructField("estado", T.StringType()), T.StructField("changed_at", T.TimestampNTZType())])


DECISIONS = "outcome string, violations long, changes long, merged boolean, batch long"
# Batches after which the changes are merged into a whole state.
MERGE_EVERY = 50


def last_batches(spark: SparkSession, base: str, before: int | None = None) -> tuple[int | None, int | None]:
    """The last batch that was applied and the last that was merged (before ``before`` when given)."""
    applied = load_or_empty(spark, f"{base}/decisions", DECISIONS).where(F.col("outcome") == "applied")
    if before is not None:
        applied = applied.where(F.col("batch") < before)
    return tuple(applied.agg(F.max("batch"), F.max(F.when(F.col("merged"), F.col("batch")))).first())


def current_state(spark: SparkSession, base: str, initial: str, before: int | None = None) -> DataFrame:
    """The state after the last applied batch (before ``before`` when given)."""
    applied, merged = last_batches(spark, base, before)
    state = spark.read.parquet(initial if merged is None else f"{base}/state/v={merged}")
    if applied == merged:
        return state
    later = spark.read.parquet(f"{base}/changed").where(
        (F.col("batch") <= applied) & (F.col("batch") > (-1 if merged is None else merged)))
    return with_changes(state, later.groupBy(*ENROLLMENT_KEY).agg(F.max_by("won", "batch").alias("won")))


def batch_winners(changes: DataFrame) -> DataFrame:
    """Per key, the values ``won`` of its latest change."""
    return changes.groupBy(*ENROLLMENT_KEY).agg(
        F.max_by(F.struct(*CHANGED), F.struct("changed_at", "change_id")).alias("won"))


def with_changes(state: DataFrame, winners: DataFrame) -> DataFrame:
    """Every state row whose key has a winner takes the winner's values."""
    joined = state.join(winners, ENROLLMENT_KEY, "left")
    return joined.select(*ENROLLMENT_KEY, *[
        F.when(F.col("won").isNotNull(), F.col(f"won.{c}")).otherwise(F.col(c)).alias(c) for c in CHANGED])


def guard_batch_writer(base: str, initial: str, merge_every: int = MERGE_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch is small beside the state: as many tasks as it was read by are enough for it.
        tasks = max(1, batch.rdd.getNumPartitions())
        changes = batch.distinct().coalesce(tasks).persist()
        state = current_state(spark, base, initial, before=batch_id)
        violations = forbidden(changes, state).count()
        merge = False
        if not violations:
            winners = batch_winners(changes).coalesce(tasks)
            winners.write.mode("overwrite").parquet(f"{base}/changed/batch={batch_id}")
            merged = last_batches(spark, base, batch_id)[1]
            merge = batch_id - (-1 if merged is None else merged) >= merge_every
            if merge:
                with_changes(state, winners).select(*ENROLLMENT_COLUMNS).write.mode("overwrite") \
                    .parquet(f"{base}/state/v={batch_id}")
        decision = [("rejected" if violations else "applied", violations, changes.count(), merge)]
        spark.createDataFrame(decision, "outcome string, violations long, changes long, merged boolean") \
            .write.mode("overwrite").parquet(f"{base}/decisions/batch={batch_id}")
        changes.unpersist()

    return write


def start_guard_stream(spark: SparkSession, source: str, base: str, initial: str,
                       files_per_batch: int = 1, available_now: bool = True, merge_every: int = MERGE_EVERY):
    stream = (spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = stream.writeStream.foreachBatch(guard_batch_writer(base, initial, merge_every)) \
        .option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def enrollment_changes_stream_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the change files through the guard and return the final enrollment state."""
    from tamiz.session import run_dir
    base = run_dir(spark, "enrollment_guard_stream")
    initial = f"{base}/initial"
    spark.read.parquet(f"{data_dir.rstrip('/')}/enrollments.parquet").write.parquet(initial)
    source = f"{data_dir.rstrip('/')}/{{enrollment_changes.parquet}}"
    start_guard_stream(spark, source, base, initial).awaitTermination()
    return current_state(spark, base, initial)
