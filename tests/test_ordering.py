"""Global numbering and running totals stay gap-free and partition-independent."""

from pyspark.sql import functions as F

from tamiz.operators.ordering import running_totals, sequence_number, top_k_per_group


def test_sequence_number_gap_free_across_partitions(spark):
    df = spark.range(0, 2000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b")).repartition(13)
    out = sequence_number(df, [F.col("a"), F.col("b")], "n", start=101).toPandas()
    assert sorted(out["n"]) == list(range(101, 2101))
    ordered = out.sort_values("n")
    assert list(zip(ordered["a"], ordered["b"])) == sorted(zip(out["a"], out["b"]))


def test_sequence_number_without_an_order_does_not_sort(spark, monkeypatch):
    df = spark.range(0, 500).repartition(9)
    monkeypatch.setattr(type(df), "orderBy", None)
    assert sorted(r.n for r in sequence_number(df, [], "n", start=7).collect()) == list(range(7, 507))


def test_running_totals_per_group(spark):
    rows = [(g, float(v), 1) for g in ("x", "y") for v in range(50)]
    df = spark.createDataFrame(rows, "g string, v double, c int").repartition(7)
    out = running_totals(df, [F.col("v")], ["c"], group=["g"]).toPandas()
    for _, part in out.groupby("g"):
        part = part.sort_values("v")
        assert list(part["c_cum"]) == list(range(1, 51))


def test_top_k_ties_by_value(spark):
    # Made-up counts with ties at the cut.
    rows = [("c1", v, n) for v, n in [("b", 5), ("a", 5), ("c", 3), ("d", 3), ("e", 1)]]
    df = spark.createDataFrame(rows, "column_name string, value string, cases long")
    top = top_k_per_group(df, ["column_name"], [F.desc("cases"), F.asc("value")], 3).orderBy("rank")
    assert [r.value for r in top.collect()] == ["a", "b", "c"]
