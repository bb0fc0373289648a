"""Functional groups of the case records: reference SQL, and one row per rule and odd spelling."""

import pytest

from tamiz.operators.dictionary import resolve_names
from tamiz.plans import case_groups as G
from tamiz.plans import case_groups_sql as S
from tests.oracle import compare, data_dir

PAIRS = [(G.risk_groups, S.RISK_GROUPS_SQL), (G.barrio_resolution, S.BARRIO_RESOLUTION_SQL),
         (G.design_matrix, S.DESIGN_MATRIX_SQL)]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, scale):
    compare(job(spark, data_dir(scale)), sql, data_dir(scale))


@pytest.mark.parametrize("name,text,label", [
    ("canal", " Derivación JUDICIAL otra ", "CANAL_JUDICIAL"), ("canal", "Otra institución social", "CANAL_TERCERO"),
    ("canal", "", "OTROS_A_REVISAR"), ("prestacion", "No  percibe", "NO_PERCIBE"), ("educacion", "Secundaro completo", "SECUNDARIO"),
    ("trabajo", "Trabajo  formal", "FORMAL"), ("trabajo", "sin trabajo formal", "OTROS"), ("vivienda", "Propia ", "PROPIA"),
    ("vivienda", "S/D", "DESCONOCIDO"), ("nacionalidad", None, "NO_ARGENTINA"), ("genero", "MUJER", "MUJER"), ("obra_social", "Si", 1)])
def test_first_rule_that_fits(spark, name, text, label):
    rules = G.RISK_GROUPS[name]
    df = spark.createDataFrame([(text,)], f"{rules.column} string")
    assert df.select(rules.label(G.MISSING)).first()[0] == label


def test_names_with_accents_within_texts_and_ties(spark):
    names = spark.createDataFrame([("san martín", 4), ("san martin norte", 2), ("peñón", 7), ("penon", 3), ("centro", 1)], "name string, comuna int")
    texts = ["san martín", "san martin", "barrio san martin norte", "peñon", "penon", "san  martinez", "zona centro san martin", "microcentro"]
    got = resolve_names(spark.createDataFrame([(t,) for t in texts], "text string"), names, "text", "name", "comuna")
    assert {r["text"]: (r["match"], r["comuna"]) for r in got.collect()} == {
        "san martín": ("exact", 4), "san martin": ("accents", 4), "barrio san martin norte": ("contained", 2), "peñon": ("accents", 3),
        "penon": ("exact", 3), "san  martinez": ("none", None), "zona centro san martin": ("contained", 4), "microcentro": ("none", None)}
    assert {r["match"] for r in resolve_names(got.select("text"), names.limit(0), "text", "name", "comuna").collect()} == {"none"}
