"""Reference SQL (DuckDB) for the myopia jobs that need no fitted model."""

from __future__ import annotations

from itertools import combinations

from tamiz.plans import myopia as M

DESIGN_MATRIX_SQL = f"""
SELECT id, [1.0, {', '.join(f'CAST({c} AS DOUBLE)' for c in M.MEASURES)}, CASE WHEN ma = 'Si' THEN 1.0 ELSE 0.0 END] AS features,
  CASE WHEN mio = 'Si' THEN 1.0 ELSE 0.0 END AS label
FROM myopia_study WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['mio', *M.MEASURES, 'ma'])}
"""

LONG_FORMAT_SQL = " UNION ALL ".join(
    f"SELECT id, mio, '{c}' AS variable, CAST({c} AS DOUBLE) AS valor FROM myopia_study"
    for c in M.MEASURES)

DUPLICATE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM myopia_study) AS rows,
  (SELECT count(*) FROM myopia_study) - (SELECT count(*) FROM (SELECT DISTINCT mio, {', '.join(M.MEASURES)}, ma FROM myopia_study)) AS duplicates
"""


def _pairs(group_sql: str, where: str) -> str:
    parts = []
    for a, b in combinations(M.MEASURES, 2):
        parts.append(f"""SELECT {group_sql} AS "group", '{a}' AS var_a, '{b}' AS var_b,
  count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs,
  CASE WHEN min({a}) FILTER (WHERE {b} IS NOT NULL) < max({a}) FILTER (WHERE {b} IS NOT NULL)
        AND min({b}) FILTER (WHERE {a} IS NOT NULL) < max({b}) FILTER (WHERE {a} IS NOT NULL)
       THEN corr({b}, {a}) END AS r
FROM myopia_study {where}""")
    return " UNION ALL ".join(parts)


PAIR_SUMMARY_SQL = _pairs("'all'", "") + " UNION ALL " + _pairs(
    "mio", "WHERE mio IS NOT NULL GROUP BY mio")

NAIVE_BAYES_SQL = f"""
WITH r AS (SELECT * FROM myopia_study WHERE mio IS NOT NULL)
SELECT mio AS class, NULL AS variable, NULL AS level, 'prior' AS statistic,
  count(*) / (SELECT count(*) FROM r) AS value FROM r GROUP BY mio
UNION ALL """ + " UNION ALL ".join(
    f"SELECT mio, '{c}', NULL, 'mean', avg({c}) FROM r GROUP BY mio UNION ALL "
    f"SELECT mio, '{c}', NULL, 'sd', stddev_samp({c}) FROM r GROUP BY mio" for c in M.MEASURES) + """
UNION ALL SELECT mio, 'ma', ma, 'prob', count(*) / sum(count(*)) OVER (PARTITION BY mio)
FROM r WHERE ma IS NOT NULL GROUP BY mio, ma
"""

SPLIT_SIZES_SQL = """
SELECT mio, 'train' AS split, CAST(ceil(0.7 * count(*)) AS BIGINT) AS rows FROM myopia_study GROUP BY mio
UNION ALL SELECT mio, 'test', count(*) - CAST(ceil(0.7 * count(*)) AS BIGINT) FROM myopia_study GROUP BY mio
"""

KDE_SQL = """
WITH v AS (SELECT mio, spheq FROM myopia_study WHERE spheq IS NOT NULL AND mio IS NOT NULL),
rng AS (SELECT min(spheq) AS lo, max(spheq) AS hi FROM v),
par AS (SELECT mio, count(*) AS n,
          0.9 * CASE WHEN quantile_cont(spheq, 0.75) - quantile_cont(spheq, 0.25) = 0 THEN stddev_samp(spheq)
                     ELSE least(stddev_samp(spheq), (quantile_cont(spheq, 0.75) - quantile_cont(spheq, 0.25)) / 1.34) END
              * power(count(*), -0.2) AS h
        FROM v GROUP BY mio),
grid AS (SELECT par.mio, k, lo + k * (hi - lo) / 511 AS x, h, n FROM par, rng, range(0, 512) t(k))
SELECT grid.mio, CAST(k AS INTEGER) AS k, x, h AS bandwidth,
  sum(exp(-0.5 * power((x - v.spheq) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density
FROM grid JOIN v ON grid.mio = v.mio GROUP BY grid.mio, k, x, h, n
"""
