"""Single odd values that a job must survive, each with the result it must give."""

import datetime

import pytest
from pyspark.sql import functions as F

from tamiz.functions.bands import serial_to_date
from tamiz.functions.text import truth_flag
from tamiz.models import glm
from tamiz.operators.columns import drop_rows
from tamiz.operators.stats import equal_width_histogram
from tamiz.plans import club


def test_date_serials_out_of_range_are_null(spark):
    df = spark.createDataFrame([(45474.0,), (2.02506e13,), (-1e12,), (None,)], "v double")
    assert [r[0] for r in df.select(serial_to_date("v")).collect()] == [datetime.date(2024, 7, 1), None, None, None]


def test_truth_of_numbers(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,)], "v double")
    assert [r[0] for r in df.select(truth_flag("v")).collect()] == [1, 0, 0]


def test_excluding_values_keeps_missing_ones(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    assert {r[0] for r in drop_rows(df, F.col("v").isin("a")).collect()} == {"b", None}


def test_hopeless_outlier_has_finite_influence(spark):
    rows = [(i, i % 10 / 10.0, float(i % 10 + i % 3 > 5)) for i in range(300)] + [(999, 60.0, 0.0)]
    fit = glm.fit_logistic(spark.createDataFrame(rows, "id long, x double, y double"), "id", "y", ["x"])
    assert glm.cooks_distance(fit).where(F.col("cooks_distance").isNull()).count() == 0
    assert glm.influence_measures(fit).count() == 301


def test_every_value_lies_inside_its_histogram_bin(spark):
    values = [0.1 * i for i in range(301)]
    bins = equal_width_histogram(spark.createDataFrame([(v,) for v in values], "v double"), ["v"], 30).collect()
    for b in bins:
        inside = sum((v > b["bin_low"] or b["bin"] == 1) and (v <= b["bin_high"] or b["bin"] == 30) for v in values)
        assert inside == b["rows"]


@pytest.mark.parametrize("n", [12])
def test_a_chain_of_dependent_batches_settles(spark, n):
    # Batch d confirms key d + 1 and moves key d: it is rejected exactly when batch d - 1 was applied.
    day = [datetime.datetime(2024, 1, 1) + datetime.timedelta(days=i) for i in range(n)]
    current = spark.createDataFrame(
        [(k, "C", 1, None, day[0], "Confirmada" if k == 0 else "Pendiente") for k in range(n + 1)],
        "dni_socio long, cod_clase string, nro_sesion int, id_membresia string, fecha_inscripcion timestamp, estado string")
    changes = [c for d in range(n) for c in (
        (2 * d, d, "C", 1, None, day[0], "Cancelada", day[d]), (2 * d + 1, d + 1, "C", 1, None, day[0], "Confirmada", day[d]))]
    _, report = club.apply_status_batches(current, spark.createDataFrame(
        changes, "change_id long, dni_socio long, cod_clase string, nro_sesion int, id_membresia string, "
                 "fecha_inscripcion timestamp, estado string, changed_at timestamp"))
    assert [r["outcome"] for r in report.orderBy("batch_date").collect()] == ["rejected", "applied"] * (n // 2)
