"""Streaming audit log: ids 1..n without loss or doubles, across a stop and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("merge_every", [2, 50])
def test_guard_stream_matches_batches(spark, merge_every):
    """Feeding one file per day, the stream reproduces the daily batch job, with and without merges."""
    from tamiz.plans import club
    from tamiz.streaming import guard
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    enr = spark.read.parquet(f"{folder}/enrollments.parquet")
    chg = spark.read.parquet(f"{folder}/enrollment_changes.parquet")
    days = sorted(r.d for r in chg.select(F.to_date("changed_at").alias("d")).distinct().collect())[:6]
    chg = chg.where(F.to_date("changed_at").isin(days))
    src = tempfile.mkdtemp(prefix="guard-src-")
    base = tempfile.mkdtemp(prefix="guard-out-")
    enr.write.parquet(f"{base}/initial")
    # Half of the files arrive, the stream runs and stops; the others arrive and it restarts.
    for i, d in enumerate(days):
        chg.where(F.to_date("changed_at") == d).coalesce(1).write.parquet(f"{src}/d{i:03d}")
        if i in (2, len(days) - 1):
            guard.start_guard_stream(spark, f"{src}/*", base, f"{base}/initial", merge_every=merge_every).awaitTermination()
    stored = spark.read.parquet(f"{base}/changed")
    # A batch of one small file is worked on by one task.
    assert len(stored.inputFiles()) == stored.select("batch").distinct().count()
    assert stored.count() <= chg.select(*club.ENROLLMENT_KEY).count()
    assert (guard.last_batches(spark, base)[1] is None) == (merge_every > len(days))
    got = guard.current_state(spark, base, f"{base}/initial")
    exp, _ = club.apply_status_batches(enr, chg)
    cols = club.ENROLLMENT_COLUMNS
    assert got.select(*cols).exceptAll(exp.select(*cols)).count() == 0
    assert exp.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_only_a_missing_folder_counts_as_empty(spark):
    from pyspark.errors import AnalysisException

    from tamiz.sources.tables import load_or_empty
    assert load_or_empty(spark, f"{tempfile.mkdtemp()}/none", "rows long").count() == 0
    with pytest.raises(AnalysisException):
        load_or_empty(spark, tempfile.mkdtemp(), "rows long, rows int")
