"""Spending per customer group, what moves satisfaction, and files that are not JSON."""

import tempfile

import numpy as np
import pytest

from tamiz.plans import purchases, purchases_sql, survey, survey_model
from tests.oracle import compare, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_yearly_spend_matches_sql(spark, scale):
    compare(purchases.yearly_spend(spark, data_dir(scale)), purchases_sql.YEARLY_SPEND_SQL, data_dir(scale))


def test_satisfaction_model_matches_newton_steps(spark):
    folder = data_dir("sf0.001")
    cleaned = survey.clean(survey.survey(spark, folder))[0]
    terms = survey_model.terms()
    data = np.array([list(map(float, r)) for r in cleaned.select(survey.target(), *terms.values()).collect()])
    y, x = data[:, 0], data[:, 1:]
    varies = x.min(axis=0) < x.max(axis=0)
    design = np.column_stack([np.ones(len(y)), x[:, varies]])
    b = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ b))
        information = design.T @ ((p * (1 - p))[:, None] * design)
        b += np.linalg.solve(information, design.T @ (y - p))
    names = ["intercept", *[t for t, v in zip(terms, varies) if v]]
    error = np.sqrt(np.diag(np.linalg.inv(information)))
    got = {r.term: r for r in survey_model.satisfaction_model(spark, folder).collect()}
    assert set(got) == set(names)
    for i, name in enumerate(names):
        r = got[name]
        assert r.estimate == pytest.approx(b[i], rel=1e-5, abs=1e-6) and r.std_error == pytest.approx(error[i], rel=1e-4)
        assert r.odds_low < r.odds_ratio < r.odds_high
        assert r.effect is None if i == 0 else r.effect == pytest.approx(b[i] * design[:, i].std(), rel=1e-5, abs=1e-6)
    assert survey_model.satisfaction_odds(cleaned.limit(0)).count() == 0
