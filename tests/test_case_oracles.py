"""Case-record jobs against their reference SQL, on the small tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import pytest

from tamiz.plans import cases as C
from tamiz.plans import cases_sql as S
from tests.oracle import compare

PAIRS = [
    (C.location_missing_unify, S.LOCATION_MISSING_UNIFY_SQL),
    (C.clinical_whitespace_clean, S.CLINICAL_WHITESPACE_CLEAN_SQL),
    (C.intake_separators, S.INTAKE_SEPARATORS_SQL),
    (C.typo_recode, S.TYPO_RECODE_SQL),
    (C.dependants, S.DEPENDANTS_COUNT_SQL),
    (C.dependants_band, S.DEPENDANTS_BAND_SQL),
    (C.end_date_tokens, S.END_DATE_TOKENS_SQL),
    (C.end_date_repair, S.END_DATE_REPAIR_SQL),
    (C.violence_flags, S.VIOLENCE_FLAGS_SQL),
    (C.total_reconcile, S.TOTAL_RECONCILE_SQL),
    (C.age_impute_median, S.AGE_IMPUTE_MEDIAN_SQL),
    (C.label_repair, S.LABEL_REPAIR_SQL),
    (C.target_encode, S.TARGET_ENCODE_SQL),
    (C.evidence_by_cohort, S.EVIDENCE_BY_COHORT_SQL),
    (C.label_contradictions, S.LABEL_CONTRADICTIONS_SQL),
    (C.age_bands, S.AGE_BANDS_SQL),
    (C.marital_one_hot, S.MARITAL_ONE_HOT_SQL),
    (C.indicator_totals, S.INDICATOR_TOTALS_SQL),
    (C.repeated_entries, S.REPEATED_ENTRIES_SQL),
    (C.schema_profile, S.SCHEMA_PROFILE_SQL),
    (C.frequency_table, S.FREQUENCY_TABLE_SQL),
    (C.top_values, S.TOP_VALUES_SQL),
    (C.distinct_profile, S.DISTINCT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_case_job_matches_sql(spark, job, sql, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, folder), sql, folder)
