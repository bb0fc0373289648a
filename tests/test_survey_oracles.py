"""Passenger-survey jobs against their reference SQL."""

import os

import pytest

from tamiz.plans import survey as S
from tamiz.plans import survey_sql as Q
from tests.oracle import compare

PAIRS = [
    (S.describe_numeric, Q.DESCRIBE_NUMERIC_SQL),
    (S.duplicate_count, Q.DUPLICATE_COUNT_SQL),
    (S.constant_columns, Q.CONSTANT_COLUMNS_SQL),
    (S.cleaned_rows, Q.CLEANED_ROWS_SQL),
    (S.bands, Q.BANDS_SQL),
    (S.count_by, Q.COUNT_BY_SQL),
    (S.crosstab_pct, Q.CROSSTAB_PCT_SQL),
    (S.segment_rates_all_pairs, Q.SEGMENT_RATES_ALL_PAIRS_SQL),
    (S.pivot_mean, Q.PIVOT_MEAN_SQL),
    (S.correlation_matrix, Q.CORRELATION_MATRIX_SQL),
    (S.density_histogram, Q.DENSITY_HISTOGRAM_SQL),
    (S.longest_delays, Q.LONGEST_DELAYS_SQL),
    (S.drivers, Q.DRIVERS_SQL),
    (S.segment_rates_by_service, Q.SEGMENT_RATES_BY_SERVICE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_survey_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, folder), sql, folder)


def test_approx_quantiles_rank_error(spark):
    """Each approximate percentile is a column value within 0.01 n of the target rank."""
    import duckdb
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = S.approx_quantiles(spark, folder).toPandas()
    con = duckdb.connect()
    con.sql(f"CREATE VIEW t AS SELECT * FROM read_parquet('{folder}/flight_survey.parquet')")
    assert len(got) == len(S.NUMERIC) * 5
    for r in got.itertuples():
        n, below, at_or_below = con.sql(
            f"SELECT count({r.column_name}), count(*) FILTER (WHERE {r.column_name} < {r.value}),"
            f" count(*) FILTER (WHERE {r.column_name} <= {r.value}) FROM t").fetchall()[0]
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n


def test_csv_round_trip_keeps_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    back = S.csv_export_reload(spark, folder)
    src = S.survey(spark, folder)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
