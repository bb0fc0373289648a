"""Club jobs: reference SQL where it can state the result, a sequential brute force for the
guarded batch updates, and hand-built rows for the guards."""

import datetime as dt
import os

import pandas as pd
import pytest

from tamiz.plans import club as C
from tamiz.plans import club_sql as S
from tests.oracle import compare

PAIRS = [
    (C.members_by_locality, S.MEMBERS_BY_LOCALITY_SQL),
    (C.member_age_report, S.MEMBER_AGE_REPORT_SQL),
    (C.member_registration, S.MEMBER_REGISTRATION_SQL),
    (C.enrollment_audit_log, S.ENROLLMENT_AUDIT_LOG_SQL),
    (C.enrollment_key_violations, S.ENROLLMENT_KEY_VIOLATIONS_SQL),
    (C.enrollment_forbidden_transitions, S.ENROLLMENT_FORBIDDEN_TRANSITIONS_SQL),
    (C.session_occupancy, S.SESSION_OCCUPANCY_SQL),
    (C.referential_audit, S.REFERENTIAL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_club_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, folder), sql, folder)


def _sequential(enr: pd.DataFrame, chg: pd.DataFrame) -> pd.DataFrame:
    """Apply the batches one date at a time, exactly as the rule reads."""
    state = enr.copy()
    key = C.ENROLLMENT_KEY
    chg = chg.drop_duplicates().copy()
    chg["d"] = chg["changed_at"].dt.date
    idx = {}
    for i, r in state.iterrows():
        idx.setdefault(tuple(r[k] for k in key), []).append(i)
    for d in sorted(chg["d"].unique()):
        batch = chg[chg["d"] == d]
        bad = False
        for _, c in batch.iterrows():
            rows = idx.get(tuple(c[k] for k in key), [])
            moves = c["estado"] is not None and not pd.isna(c["estado"]) and c["estado"] != C.LOCKED
            if moves and any(state.at[i, "estado"] == C.LOCKED for i in rows):
                bad = True
        if bad:
            continue
        batch = batch.sort_values(["changed_at", "change_id"])
        for _, c in batch.iterrows():
            for i in idx.get(tuple(c[k] for k in key), []):
                for col in C.CHANGED:
                    state.at[i, col] = c[col]
    return state


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_update_matches_sequential(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    enr = C.enrollments(spark, folder)
    chg = spark.read.parquet(f"{folder}/enrollment_changes.parquet")
    got = C.enrollment_status_update(spark, folder).toPandas()
    exp = _sequential(enr.toPandas(), chg.toPandas())

    def canon(df):
        df = df[C.ENROLLMENT_COLUMNS].astype(object).where(df[C.ENROLLMENT_COLUMNS].notna(), None)
        return sorted(map(lambda t: tuple(str(x) for x in t), df.itertuples(index=False)))
    assert canon(got) == canon(exp)


def test_guarded_delete_outcomes(spark):
    from tamiz.operators.tables import guarded_delete
    classes = spark.createDataFrame([("A",), ("B",)], "cod_clase string")
    sessions = spark.createDataFrame([("A", 1)], "cod_clase string, nro_sesion int")
    req = spark.createDataFrame([("A",), ("B",), ("Z",), (" A",), ("A",)], "cod_clase string")
    out, remaining = guarded_delete(req, classes, sessions, "cod_clase")
    got = {r.cod_clase: r.outcome for r in out.collect()}
    assert got == {"A": "blocked", "B": "deleted", "Z": "not_found", " A": "not_found"}
    assert [r.cod_clase for r in remaining.collect()] == ["A"]


def test_guarded_update_rejects_whole_batch(spark):
    ts = dt.datetime(2025, 1, 1, 10)
    enr = spark.createDataFrame(
        [(1, "A", 1, "m", ts, "Confirmada"), (2, "A", 1, "m", ts, "Pendiente")],
        "dni_socio long, cod_clase string, nro_sesion int, id_membresia string, "
        "fecha_inscripcion timestamp, estado string")
    chg = spark.createDataFrame(
        [(1, 2, "A", 1, "x", ts, "Confirmada", ts), (2, 1, "A", 1, "y", ts, "Cancelada", ts),
         (3, 2, "A", 1, None, ts, None, ts + dt.timedelta(days=1))],
        "change_id long, dni_socio long, cod_clase string, nro_sesion int, id_membresia string, "
        "fecha_inscripcion timestamp, estado string, changed_at timestamp")
    state, report = C.apply_status_batches(enr, chg)
    rows = {r.dni_socio: (r.id_membresia, r.estado) for r in state.collect()}
    assert rows == {1: ("m", "Confirmada"), 2: (None, None)}
    outcome = {r.batch_date: r.outcome for r in report.collect()}
    assert sorted(outcome.values()) == ["applied", "rejected"]
