"""Session helpers: where jobs write their outputs and checkpoints.

Jobs that write snapshots, logs or checkpoints put them under the shared folder that the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so no job
ever writes over an input or over an earlier run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured.

    A cluster names the folder in ``spark.checkpoint.dir``. Only a local session (tests,
    a laptop) without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tamiz-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tamiz/{job}/{uuid.uuid4().hex}"


def write_reports(folder: str, **reports) -> None:
    """Write every report as a table of its name in ``folder``, beside a job's result."""
    for name, report in reports.items():
        report.write.parquet(f"{folder}/{name}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Reliable checkpoints survive the loss of executors, unlike local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
