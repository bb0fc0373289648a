"""Follow-up of cases against NumPy and brute force: open alerts, feature selection, spellings."""

import numpy as np
import pytest
from tamiz.operators.spelling import suggestions
from tamiz.plans import case_alerts, case_groups, cases
from tests.oracle import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_open_alerts_match_a_direct_fit(spark, scale):
    folder = data_dir(scale)
    design = {r.case_id: r for r in case_groups.design_matrix(spark, folder).collect()}
    repaired = {r.case_id: r.was_missing for r in cases.label_repair(spark, folder).collect()}
    known = [r for k, r in design.items() if not repaired[k]]
    x = np.array([[1.0, *r.features] for r in known])
    label = np.array([r.label for r in known])
    w = np.array([len(label) / (2 * (label == v).sum()) for v in label])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    b = np.linalg.solve(x.T @ (w[:, None] * x) + penalty, x.T @ (w * (2 * label - 1)))
    got = case_alerts.open_alerts(spark, folder).collect()
    assert {r.case_id for r in got} == {k for k in design if repaired[k]}
    for r in got:
        assert r.score == pytest.approx(float(np.dot(b, [1.0, *design[r.case_id].features])), abs=1e-9)
        assert (r.rule_label, r.predicted) == (design[r.case_id].label, int(r.score > 0))


def r_squared(x, y):
    x = np.column_stack([np.ones(len(y)), *x])
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - rest @ rest / ((y - y.mean()) ** 2).sum()


def test_feature_selection_never_falls(spark):
    rows = sorted(case_alerts.feature_selection(spark, data_dir("sf0.001")).collect())
    assert [r.step for r in rows] == list(range(1, 16)) and len({r.feature for r in rows}) == 15
    assert all(a.r_squared <= b.r_squared for a, b in zip(rows, rows[1:]))


def one_slip(a, b):
    """Whether two plain texts are equal or one slip apart, with no digit concerned."""
    if a == b:
        return True
    if len(a) == len(b):
        i = [k for k in range(len(a)) if a[k] != b[k]]
        swap = len(i) == 2 and i[1] == i[0] + 1 and a[i[0]] == b[i[1]] and a[i[1]] == b[i[0]]
        return (len(i) == 1 or swap) and not any(c.isdigit() for k in i for c in (a[k], b[k]))
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:k] + long[k + 1:] == short and not long[k].isdigit() for k in range(len(long)))


def test_suggestions_match_all_pairs(spark):
    # Made-up spellings: slips of every kind, digits, accents, short words, repeats and white space.
    values = (["primaria"] * 5 + ["PRIMARIA "] + ["primria"] * 2 + ["pirmaria", "primarias", "primarla", "rpimarai", "Peñón", "penon", "penon"]
              + ["calle 12"] * 3 + ["calle 13", "calle 21", "calle12", "calle 1"] + ["abc"] * 3 + ["abd", None, "", "aaaa", "aaaaa", "aaaaa", "a_b  cd", "a b cd", "ab cd"])
    counts: dict = {}
    for v in values:
        v = " ".join((v or "").lower().replace("_", " ").split())
        if len(v) > 3:
            counts[v] = counts.get(v, 0) + 1
    plain = str.maketrans("ñó", "no")
    expected = {}
    for v, n in counts.items():
        like = [(-m, o) for o, m in counts.items() if m > n and one_slip(v.translate(plain), o.translate(plain))]
        if like:
            expected[v] = (n, min(like)[1], -min(like)[0])
    df = spark.createDataFrame([(v, None) for v in values], "text string, other string")
    got = suggestions(df, ["text", "other"]).collect()
    assert {r.value: (r.cases, r.suggestion, r.suggestion_cases) for r in got} == expected
    assert {r.column_name for r in got} == {"text"} and "primria" in expected and "calle 13" not in expected
    assert suggestions(df.limit(0), ["text"]).count() == 0


def test_suggestions_of_long_texts(spark):
    # Made-up reports of 30,000 characters; all forms of one written out would take 900 MB.
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abcdefgh"), 30_000)) for _ in range(12)]
    slips = [texts[0][:20_000] + texts[0][20_001:], texts[1][:100] + "z" + texts[1][101:], texts[2] + "z", "1" + texts[3]]
    got = suggestions(spark.createDataFrame([(t,) for t in [*texts, *texts, *slips]], "text string"), ["text"]).collect()
    assert {(r.value, r.suggestion, r.cases, r.suggestion_cases) for r in got} == {
        (slip, text, 1, 2) for slip, text in zip(slips[:3], texts)}
