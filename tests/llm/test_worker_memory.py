"""Python processes outlive their tasks, so what a task held must not stay with them."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from domainsift.llm.tables import map_batches


def _own_mb(pid: int) -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]) // 1024


def test_memory_of_a_task_is_given_back(spark):
    def work(batch):
        before = _own_mb(os.getpid())
        numbers = pa.array(np.arange(50_000))
        held = [pc.add(numbers, i) for i in range(600)]
        return {"pid": [os.getpid()], "before": [before], "held": [sum(a.nbytes for a in held) >> 20]}

    ran = map_batches(spark.range(1, numPartitions=1), work, "pid long, before long, held long").collect()[0]
    assert ran["held"] > 200
    assert _own_mb(ran["pid"]) - ran["before"] < 60
