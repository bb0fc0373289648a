"""The reports that jobs write beside their results are read back and compared with the tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tamiz.plans import bodyfat, cases, club, myopia, purchases, survey
from tamiz.session import checkpoint_root
from tests.oracle import data_dir

FOLDER = data_dir("sf0.001")


@pytest.fixture
def report(spark):
    def read(job, name):
        root = checkpoint_root(spark).removeprefix("file:")
        return spark.read.parquet(max(glob.glob(f"{root}/tamiz/{job}/*/{name}"), key=os.path.getmtime))

    return read


def test_members_and_registration(spark, report):
    rows = club.members_by_locality(spark, FOLDER).count()
    assert report("members_by_locality", "matches").first()["matches"] == rows > 0
    outcomes = club.member_registration(spark, FOLDER)
    assert sum(r["requests"] for r in report("members_snapshot", "outcome_counts").collect()) == outcomes.count()


def test_totals(spark, report):
    out = cases.total_reconcile(spark, FOLDER)
    assert report("case_total_reconcile", "total_summary").first() == (out.where("matches").count(), out.where("not matches").count())


def test_cleaning_steps(spark, report):
    cleaned = survey.cleaned_rows(spark, FOLDER)
    steps = {r["step"]: r["rows"] for r in report("survey_cleaned", "step_counts").collect()}
    assert steps == {r["step"]: r["rows"] for r in survey.cleaning_counts(survey.survey(spark, FOLDER)).collect()}
    assert steps["adults"] == cleaned.count()
    survey.drivers(spark, FOLDER).count()
    assert report("survey_banded", "table").columns[:len(cleaned.columns)] == cleaned.columns
    assert {r["step"]: r["rows"] for r in report("survey_banded", "step_counts").collect()} == steps


def test_redundant_column(spark, report):
    purchases.preparation(spark, FOLDER)
    assert report("purchases_prepared", "redundancy").first() == purchases.discount_promo_equal(spark, FOLDER).first()


def test_body_measures(spark, report):
    counts = {r["variable"]: r["outliers"] for r in bodyfat.box_stats(spark, FOLDER).collect() if r["outliers"]}
    assert {r["variable"]: r["count"] for r in report("bodyfat_box_stats", "outliers").groupBy("variable").count().collect()} == counts
    bodyfat.regression_study(spark, FOLDER)
    assert report("bodyfat_regression", "dropped_keys").count() == bodyfat.missing_rows(spark, FOLDER).count()
    assert report("bodyfat_regression", "correlations").where("var_a = var_b and r = 1").count() == 9


def test_split_and_study(spark, report):
    parts = myopia.split(spark, FOLDER)
    assert {tuple(r) for r in report("myopia_split", "split_sizes").collect()} == {tuple(r) for r in parts.groupBy("mio", "split").count().collect()}
    myopia.classifier_study(spark, FOLDER)
    assert report("myopia_study", "aic").count() == report("myopia_study", "deviance").count() == 2
    assert report("myopia_study", "steps").where("step = 0 and removed_term is null").count() == 1
    assert report("myopia_study", "vif").where("vif < 0.999999").count() == 0
    assert report("myopia_study", "hosmer_lemeshow").agg(F.sum("n")).first()[0] > 0
    assert report("myopia_study", "leverage").count() > 0 and report("myopia_study", "cooks").columns == ["id", "cooks_distance"]


def test_orphans_are_set_aside(spark, report):
    for r in club.referential_audit(spark, FOLDER).collect():
        assert report("club_quarantine", r["link"]).count() == r["orphan_rows"]
