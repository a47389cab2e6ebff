import os
import shutil

import pytest

from domainsift.plans import records, streams
from domainsift.streaming import jobs


def test_stream_ingest_equals_batch(spark, sf):
    assert sorted(streams.stream_ingest_rdap_docs(spark, sf).collect()) == sorted(records.ingest_rdap_docs(spark, sf).collect())
    assert sorted(streams.stream_ingest_dns_docs(spark, sf).collect()) == sorted(records.ingest_dns_docs(spark, sf).collect())


@pytest.fixture(scope="module")
def folder_tables(spark, sf, tmp_path_factory):
    """Two data folders whose tables are folders of several files; the first holds only some of the files of the second."""
    whole, part = (str(tmp_path_factory.mktemp(n)) for n in ("whole", "part"))
    for name in ("feed_entries", "rdap_docs", "dns_docs", "run_logs"):
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(5).write.parquet(f"{whole}/{name}.parquet")
        files = sorted(f for f in os.listdir(f"{whole}/{name}.parquet") if f.endswith(".parquet"))
        os.mkdir(f"{part}/{name}.parquet")
        for f in files[:2]:
            shutil.copy(f"{whole}/{name}.parquet/{f}", f"{part}/{name}.parquet/{f}")
    return part, whole


STREAMS = {
    "stream_ingest_rdap_docs": records.ingest_rdap_docs, "stream_ingest_dns_docs": records.ingest_dns_docs,
    "stream_feed_daily_counts": None, "stream_run_log_monitor": None, "stream_score_feed_entries": None,
}


def test_monitor_state_matches_rule():
    state = jobs.run_state([3, 1, 2, 4, 5, 6], [0.4, 0.5, 0.4, 0.45, 0.41, 0.3], patience=3)
    assert state == {"epochs": 6, "last_epoch": 6, "best_val_loss": 0.3, "best_epoch": 6, "since_best": 0, "stopped": True}
