"""Overlapping pieces that arrive in any order and any number of files, joined while they stream."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from promptframe.operators.content import join_pieces
from promptframe.streaming.overlaps import merge_overlapping_stream

ROCKS = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
SCHEMA = "rid string, seq int, ts timestamp, text string, finished boolean"


@pytest.fixture()
def rocks(spark):
    before = spark.conf.get(ROCKS[0])
    spark.conf.set(*ROCKS)
    yield
    spark.conf.set(ROCKS[0], before)


@pytest.mark.parametrize("files", [1, 4])
def test_any_cut_gives_the_same_texts(spark, rocks, tmp_path, files):
    rng, start, rows, want = random.Random(4), datetime(2026, 5, 4), [], {}
    for rid in map(str, range(12)):
        pieces = ["ab"[k % 2] * 2 + "".join(rng.choice("abc") for _ in range(3)) for k in range(5)]
        ends = rid not in ("3", "4")  # two responses break off
        rows += [(rid, k, start + timedelta(minutes=k), text, ends and k == 4) for k, text in enumerate(pieces) if (rid, k) != ("5", 2)]
        want[rid] = (join_pieces([p for k, p in enumerate(pieces) if (rid, k) != ("5", 2)]), "complete" if ends else "incomplete")
    rows += rows[:9]
    rng.shuffle(rows)
    later = [("end", 0, start + timedelta(days=n), "x", True) for n in (1, 2)]
    for number, part in enumerate([*(rows[k::files] for k in range(files)), later[:1], later[1:]]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{number}")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    for _ in range(2):  # the second run goes on where the first ended, and adds nothing
        query = merge_overlapping_stream(stream).writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/state").outputMode("append")
        query.trigger(availableNow=True).start().awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out").where("rid <> 'end'").collect()
    assert {r.rid: (r.text, r.status) for r in got} == want and len(got) == len(want)
