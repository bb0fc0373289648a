"""Texts whose first hash is equal keep their own repeated passages."""

import numpy as np
from pyspark.sql import functions as F

from tamiz.llm.repeated_passages import repeated_windows


def test_texts_with_one_equal_hash_stay_apart(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[:12]), " ".join(["x", "y", *words[:12]]), " ".join(words[20:])]
    rows = spark.createDataFrame([(t, 7, i) for i, t in enumerate(texts)], "text string, text_key long, text_check long")
    got = repeated_windows(rows.coalesce(1), 10).groupBy("text_check").agg(F.collect_list(F.struct("start", "run")).alias("runs")).collect()
    covered = {r.text_check: sorted({s for start, run in r.runs for s in np.arange(start, start + run).tolist()}) for r in got}
    assert covered == {0: [0, 1, 2], 1: [2, 3, 4]}
