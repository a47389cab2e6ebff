import pytest

from domainsift.operators import runs as run_operators
from domainsift.plans import attribution, evaluation, runs
from tests.oracle import assert_matches

JOBS = [
    (runs.compare_stopping_monitors, runs.COMPARE_STOPPING_MONITORS_SQL),
    (evaluation.check_logged_losses, evaluation.CHECK_LOGGED_LOSSES_SQL),
    (attribution.explain_model_errors, attribution.EXPLAIN_MODEL_ERRORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_model_reviews_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_f1_monitor_prefers_higher_values(spark):
    f1 = [0.5, 0.7, 0.7, 0.6, 0.7, 0.9]
    logs = spark.createDataFrame(
        [("a.csv", i, 1.0 / i, x) for i, x in enumerate(f1, 1)], "file_path string, epoch int, val_loss double, val_f1 double"
    )
    found = {r.monitor: tuple(r)[2:] for r in run_operators.compare_monitors(logs).collect()}
    assert found == {"f1": (2, 5, True, 0.7), "loss": (6, 6, False, 0.9)}
