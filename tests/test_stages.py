"""Stage times of requests: made-up requests with known times, and the jobs against plain SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from promptframe.operators import stages
from promptframe.plans import stages as jobs
from rowcheck import ODD, SF, assert_same_rows, duckdb_for, rows_of_spark, rows_of_sql

START = datetime(2026, 5, 4, 10)
SCHEMA = "rid string, worker string, " + ", ".join(f"{name} timestamp" for name in stages.TIMES)


def _requests(spark, rows: list[dict[str, float]]):
    """Requests from the minutes after ten at which they reached each stage."""
    at = lambda row, name: START + timedelta(minutes=row[name]) if name in row else None
    return spark.createDataFrame([(str(i), "w", *(at(row, name) for name in stages.TIMES)) for i, row in enumerate(rows)], SCHEMA)


def test_kinds_and_missing_stages(spark):
    rows = [
        {"wait_queue_at": 0, "forward_at": 1, "completed_at": 3},
        {"bootstrap_queue_at": 0, "wait_queue_at": 2, "forward_at": 3, "completed_at": 7, "prefill_transfer_at": 8},
        {"prealloc_queue_at": 0, "decode_transfer_at": 1, "wait_queue_at": 3, "forward_at": 3, "completed_at": 2},
        {"prealloc_queue_at": 0, "wait_queue_at": 3},
        {},
    ]
    got = {int(r.rid): r for r in stages.stage_durations(_requests(spark, rows)).collect()}
    assert [got[i].kind for i in range(5)] == ["unified", "prefill", "decode", "invalid", "unified"]
    seconds = [(r.bootstrap_s, r.prealloc_s, r.transfer_s, r.queue_s, r.forward_s) for _, r in sorted(got.items())]
    assert seconds == [(None, None, None, 60, 120), (120, None, None, 60, 240), (None, 60, 120, 0, None), (None,) * 5, (None,) * 5]
    assert [got[i].missing for i in range(5)] == [[], [], ["forward"], [], ["queue", "forward"]]
    assert [r.rid for r in stages.invalid_requests(_requests(spark, rows)).collect()] == ["3"]


def test_load_of_touching_and_long_spans(spark):
    rows = [{"forward_at": 0, "completed_at": 30}, {"forward_at": 30, "completed_at": 60}, {"wait_queue_at": 110, "forward_at": 250, "completed_at": 250}]
    got = stages.worker_load(_requests(spark, rows)).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in got] == [
        (START, 0, 1, 1.0, 1.0), (START + timedelta(hours=1), 1, 0, 0.0, 0.0), (START + timedelta(hours=2), 1, 0, 0.0, 0.0),
        (START + timedelta(hours=3), 1, 0, 0.0, 0.0), (START + timedelta(hours=4), 1, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("folder", [SF, ODD])
@pytest.mark.parametrize("name", ["find_stage_bottlenecks", "worker_load_timeline"])
def test_matches_sql(spark, folder, name):
    query, sql = getattr(jobs, f"{name}_query"), getattr(jobs, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_sql(duckdb_for(folder), sql))
