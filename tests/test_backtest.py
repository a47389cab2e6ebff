"""Backtests by quarter: which quarters count, the stopping rule, and that the saved model made the judgement."""

from collections import Counter

import pytest
from domainsift.plans import backtest
from domainsift.session import new_output_path

LINES = "line_no long, domain_name string, label int, quarter string"


def test_quarters_need_enough_earlier_lines_of_both_classes(spark):
    numbers = {"2023Q4": (9, 40), "2024Q1": (1, 0), "2024Q3": (0, 1), "2025Q1": (5, 5)}
    rows = [(0, "x", label, q) for q, n in numbers.items() for label in (0, 1) for _ in range(n[label])]
    assert backtest.quarters_to_judge(spark.createDataFrame(rows, LINES)) == [("2024Q3", 50), ("2025Q1", 51)]
    assert backtest.backtest(spark.createDataFrame([], LINES), new_output_path(spark, "none"), "x") == []


@pytest.mark.parametrize("folder,task", [("odd", "malware"), ("sf0.01", "dga")])
def test_backtest_of_the_lists(spark, data_root, folder, task):
    folder = f"{data_root}/{folder}"
    counts = Counter()
    for r in spark.read.parquet(f"{folder}/feed_entries.parquet").collect():
        if r.feed in ("benign_a", "benign_b", task) and r.domain_name is not None and r.listed_at:
            counts[f"{r.listed_at.year}Q{(r.listed_at.month + 2) // 3}", r.feed == task] += 1
    found = backtest.backtest_domain_classifier(spark, folder, task).collect()
    quarters = sorted({q for q, _ in counts})
    assert [r.quarter for r in found] == quarters[1:]
    for r in found:
        test = [counts[r.quarter, c] for c in (False, True)]
        assert (r.train_rows, r.test_rows) == (sum(n for (q, _), n in counts.items() if q < r.quarter), sum(test))
        assert r.rounds == min(20, r.best_round + 3) and r.majority_share == max(test) / sum(test)
    assert sum(r.accuracy * r.test_rows for r in found) > sum(r.majority_share * r.test_rows for r in found)
