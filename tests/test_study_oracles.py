"""Body-fat, myopia and purchase jobs against their reference SQL."""

import os

import pytest

from tamiz.plans import bodyfat as B
from tamiz.plans import bodyfat_sql as BS
from tamiz.plans import myopia as M
from tamiz.plans import myopia_sql as MS
from tamiz.plans import purchases as P
from tamiz.plans import purchases_sql as PS
from tests.oracle import compare

PAIRS = [
    (B.missing_rows, BS.MISSING_ROWS_SQL),
    (B.histogram, BS.HISTOGRAM_SQL),
    (B.box_stats, BS.BOX_STATS_SQL),
    (B.width_histogram, BS.WIDTH_HISTOGRAM_SQL),
    (B.trend_lines, BS.TREND_LINES_SQL),
    (B.correlation_propagate, BS.CORRELATION_PROPAGATE_SQL),
    (M.design_matrix, MS.DESIGN_MATRIX_SQL),
    (M.long_format, MS.LONG_FORMAT_SQL),
    (M.duplicate_count, MS.DUPLICATE_COUNT_SQL),
    (M.pair_summary, MS.PAIR_SUMMARY_SQL),
    (M.naive_bayes, MS.NAIVE_BAYES_SQL),
    (M.split_report, MS.SPLIT_SIZES_SQL),
    (M.kde, MS.KDE_SQL),
    (P.discount_promo_equal, PS.COLUMNS_EQUAL_SQL),
    (P.describe, PS.DESCRIBE_ALL_SQL),
    (P.preparation, PS.PREPARATION_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f"{p[0].__module__.split('.')[-1]}.{p[0].__name__}" for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_study_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, folder), sql, folder)
