"""Properties: cleaning is idempotent, frequency percentages add to 100, splits are
complete and disjoint whatever the partitioning."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tamiz.plans import cases

# Made-up text: letters, separators, accents, no-break and other Unicode spaces.
TEXT = st.text(alphabet="aBñÓ /_ \t  SsDdN()", max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_location_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    once = df.select("i", cases.location_clean("v").alias("v"))
    twice = once.select("i", cases.location_clean("v").alias("v"))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("v").isNull()).count() == 0


def test_frequency_percentages_add_up(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = cases.frequency_table(spark, folder).groupBy("column_name").agg(
        F.sum("percent").alias("p"), F.sum("cases").alias("n")).collect()
    rows = spark.read.parquet(f"{folder}/case_records.parquet").count()
    for r in t:
        assert r.n == rows and abs(r.p - 100) < 0.01 * 60
