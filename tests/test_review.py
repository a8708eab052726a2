import pytest
from comparisons import assert_same_rows, data_dir

from vitrine.plans import review

CASES = [(review.risk_threshold_choice, review.RISK_THRESHOLD_SQL), (review.label_error_search, review.LABEL_ERRORS_SQL),
         (review.scan_model_agreement, review.SCAN_AGREEMENT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)
