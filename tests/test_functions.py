"""Column expressions and small operators on hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tamiz.functions.bands import cut, ladder, serial_to_date
from tamiz.functions.text import (fold_tokens, lower_strip, map_values, parse_decimal, recode,
                                  spaces_to_blank, strip)
from tamiz.operators.clean import impute_group_median, impute_median
from tamiz.plans import cases, purchases, survey


def _col(spark, values, t="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {t}")


def _vals(df, col="out"):
    return [r[col] for r in df.orderBy("i").collect()]


def test_missing_tokens_fold_after_normalising(spark):
    df = _col(spark, [" Sin Datos ", None, "S/D", " Centro", " sin datos "])
    out = df.select("i", fold_tokens(lower_strip("v"), ["sin datos", "s/d"], "desconocida").alias("out"))
    assert _vals(out) == ["desconocida"] * 3 + ["centro", "desconocida"]


def test_whitespace_unified_not_collapsed(spark):
    df = _col(spark, ["a  b", " x\ty \r\n"])
    out = df.select("i", strip(spaces_to_blank("v")).alias("out"))
    assert _vals(out) == ["a  b", "x y"]


def test_recode_passes_through_map_values_nulls(spark):
    df = _col(spark, ["a", "zz", None])
    out = df.select("i", recode("v", {"a": "b"}).alias("out"), map_values("v", {"a": 1}).alias("m"))
    assert _vals(out) == ["b", "zz", None]
    assert _vals(out, "m") == [1, None, None]


def test_decimal_parsing(spark):
    df = _col(spark, ["3", " 2", "2.0", "45.6k", "1e3", "-4", None])
    out = df.select("i", parse_decimal(strip("v")).alias("out"))
    assert _vals(out) == [3.0, 2.0, 2.0, None, None, -4.0, None]


def test_dependants_count_rule(spark):
    rows = [(i, v) for i, v in enumerate(["NO", "3", "x", None, " no ", "2.9", "-1"])]
    df = spark.createDataFrame(rows, "i int, cant_personas_a_cargo string")
    out = df.select("i", cases.dependants_count().alias("out"))
    assert _vals(out) == [0, 3, 0, 0, 0, 2, -1]


def test_impute_median_truncates(spark):
    df = spark.createDataFrame([(0, 20.0), (1, 25.0), (2, None)], "i int, edad double")
    assert _vals(impute_median(df, "edad", as_int=True), "edad") == [20, 25, 22]


def test_group_median_keeps_empty_groups_and_null_keys(spark):
    rows = [(0, "a", 1.0), (1, "a", 3.0), (2, "a", None), (3, "b", None), (4, None, None)]
    df = spark.createDataFrame(rows, "i int, g string, x double")
    assert _vals(impute_group_median(df, "x", "g"), "x") == [1.0, 3.0, 2.0, None, None]


def test_label_repair_rule(spark):
    rows = [(0, None, "Perimetral", "45474"), (1, None, "Perimetral", "45473"),
            (2, "no", "Perimetral", "45474"), (3, " Sin datos", "NO", "hasta junio"),
            (4, None, "Botón", "hasta el 30 de junio"), (5, "Otra cosa", None, None)]
    df = spark.createDataFrame(rows, "i int, denuncio string, medidas_de_proteccion string, "
                                     "fecha_fin_de_vigencia string")
    repaired, missing = cases.repaired_label()
    out = df.select("i", repaired.alias("out"), missing.alias("m"))
    assert _vals(out) == ["si", "no", "no", "no", "si", "otra cosa"]
    assert _vals(out, "m") == [True, True, False, True, True, False]


def test_serial_dates(spark):
    df = _col(spark, [45474.0, 45809.0, None], "double")
    out = df.select("i", serial_to_date("v").alias("out"))
    assert _vals(out) == [dt.date(2024, 7, 1), dt.date(2025, 6, 1), None]


def test_cut_right_closed_first_closed(spark):
    df = _col(spark, [16.0, 17.0, 29.0, 30.0, 36.0, 37.0, 45.0, 85.0, 86.0, None], "double")
    out = df.select("i", cut("v", [17, 29.5, 36, 45, 85], [1, 2, 3, 4]).alias("out"))
    assert _vals(out) == [None, 1, 1, 2, 2, 3, 3, 4, None, None]


def test_delay_ladder(spark):
    df = _col(spark, [0.0, 15.0, 16.0, 60.0, 180.0, 181.0, -3.0, None], "double")
    out = df.select("i", survey.delay_band("v").alias("out"))
    labels = survey.DELAY_LABELS
    assert _vals(out) == [survey.DELAY_ZERO, labels[0], labels[1], labels[1], labels[2], labels[3],
                          labels[0], None]
    assert _vals(df.select("i", ladder("v", [1], ["lo", "hi"]).alias("out")))[-1] is None


def test_quartile_bins(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 10)], "i int, age long")
    edges = purchases.age_quartile_edges(df)
    out = df.select("i", cut("age", edges, [1, 2, 3, 4]).alias("out"))
    assert _vals(out) == [1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_columns_equal_null_is_mismatch(spark):
    df = spark.createDataFrame([(None, None), ("Yes", "Yes")], "a string, b string")
    r = purchases.columns_equal(df, "a", "b").first()
    assert (r.all_equal, r.mismatches) == (False, 1)
    empty = spark.createDataFrame([], "a string, b string")
    assert purchases.columns_equal(empty, "a", "b").first().all_equal is True


def test_validated_insert_order_and_reasons(spark):
    from tamiz.operators.tables import validated_insert
    members = spark.createDataFrame([(1, "n", "a", "e")], "dni long, nombre string, apellido string, email string")
    ts = dt.datetime(2025, 1, 1)
    reqs = spark.createDataFrame(
        [(10, 1, None, "a", "e", ts), (11, 1, "n", "a", "e", ts), (12, 2, "n", "a", "e", ts + dt.timedelta(1)),
         (13, 2, "n", "a", "e", ts), (14, None, "n", "a", "e", ts), (15, 3, "", "a", "e", ts)],
        "request_id long, dni long, nombre string, apellido string, email string, requested_at timestamp")
    out = validated_insert(reqs, members, "dni", ["dni", "nombre", "apellido", "email"],
                           [F.col("requested_at"), F.col("request_id")], "request_id")
    got = {r.request_id: r.outcome for r in out.collect()}
    assert got == {10: "missing_required", 11: "already_registered", 12: "already_registered",
                   13: "inserted", 14: "missing_required", 15: "inserted"}


def test_column_operators(spark):
    from tamiz.operators import columns as C
    df = spark.createDataFrame([(1, "b", 5.0), (1, "a", None), (None, "c", 2.0), (None, "d", 1.0)],
                               "k long, Name string, x double")
    first = C.dedupe_by(df, ["k"], [F.col("Name")]).orderBy("Name").collect()
    assert [(r.k, r.Name) for r in first] == [(1, "a"), (None, "c")]
    assert C.snake_case_columns(df.withColumnRenamed("Name", "Full Name")).columns == ["k", "full_name", "x"]
    assert C.select_where(df, prefix="N").columns == ["Name"]
    lab = df.select(C.categorize([(F.col("x") > 4, "hi"), (F.col("x") > 1, "mid")], "lo").alias("c"))
    assert [r.c for r in lab.collect()] == ["hi", "lo", "mid", "lo"]
    up = C.update_where(df, F.col("x") > 1.5, {"x": F.lit(0.0)})
    assert sorted(r.x for r in up.collect() if r.x is not None) == [0.0, 0.0, 1.0]


def test_number_flag_label_helpers(spark):
    from tamiz.functions.text import impute_label, is_informative, to_number, truth_flag
    df = _col(spark, ["NO", "3", "x", None, " no ", "True", "Sí"])
    out = df.select("i", to_number("v", {"no": 0}).alias("out"), truth_flag("v").alias("f"),
                    is_informative("v", ["no", "x"]).alias("inf"),
                    impute_label("v", F.col("v").isNull(), "si", "no").alias("lab")).orderBy("i").collect()
    assert [r.out for r in out] == [0.0, 3.0, None, None, 0.0, None, None]
    assert [r.f for r in out] == [0, 0, 0, 0, 0, 1, 1]
    assert [r.inf for r in out] == [False, True, False, False, False, True, True]
    assert out[3].lab == "si" and out[0].lab == "NO"


def test_qcut_and_null_counts(spark):
    from tamiz.operators.columns import null_counts, qcut
    df = spark.createDataFrame([(i, float(i) if i % 4 else None) for i in range(1, 13)], "i int, x double")
    b = qcut(df, "x", 3).orderBy("i").collect()
    assert [r.x_bin for r in b if r.x is not None] == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert all(r.x_bin is None for r in b if r.x is None)
    counts = {r.column_name: r.nulls for r in null_counts(df).collect()}
    assert counts == {"i": 0, "x": 3, "__total__": 3}
