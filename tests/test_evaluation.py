import pytest

from domainsift.plans import evaluation
from tests.oracle import assert_matches

ORACLES = [
    (evaluation.evaluate_trained_models, evaluation.EVALUATE_TRAINED_MODELS_SQL),
    (evaluation.logits_to_predictions, evaluation.LOGITS_TO_PREDICTIONS_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_evaluation_jobs_match_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


def _hand_logits(spark):
    # Labels 0,0,1,1,1,0 with P(class 1) = .1,.6,.6,.9,.5,.2, written as logits (0, d).
    import math
    probs = [0.1, 0.6, 0.6, 0.9, 0.5, 0.2]
    labels = [0, 0, 1, 1, 1, 0]
    rows = [(i, "domain", "dga", "m", y, [0.0, math.log(p / (1 - p))]) for i, (p, y) in enumerate(zip(probs, labels))]
    return spark.createDataFrame(rows, "example_id long, modality string, task string, model string, label tinyint, logits array<double>")


def test_hand_computed_metrics(spark):
    hist = evaluation.margin_histogram(_hand_logits(spark))
    r = evaluation.evaluation_report(hist).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 1, 1, 2)
    for v in (r.accuracy, r.precision, r.recall, r.f1):
        assert abs(v - 2 / 3) < 1e-9
    assert abs(r.roc_auc - 0.833333) < 1e-6
    assert abs(r.log_loss - 0.425688) < 2e-3  # margins are rounded to 2 decimals


def test_approx_auc_close_to_exact(spark, sf):
    exact = {tuple(r[:3]): r.roc_auc for r in evaluation.evaluate_trained_models(spark, sf).collect()}
    approx = evaluation.approx_roc_auc(spark, sf).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[:3])]
        assert (e is None and r.auc_estimate is None) or abs(r.auc_estimate - e) <= 0.002
