"""Cache inventories merged from made-up events in any order."""

from __future__ import annotations

import random

import pytest

from promptframe.streaming.inventory import inventory_sink, read_inventory

SCHEMA = "worker int, seq long, op string, block_hashes array<long>"


def _events(rng: random.Random) -> list[tuple]:
    rows = []
    for worker in (1, 2, 3):
        for seq in range(1, 60):
            op = rng.choices(["stored", "removed", "cleared"], [12, 6, 1])[0]
            rows.append((worker, seq, op, [] if op == "cleared" else rng.sample(range(15), rng.randint(1, 3))))
    return rows


def _held(rows: list[tuple]) -> list[tuple]:
    """Blocks held after all events in order."""
    held = {}
    for worker, seq, op, hashes in sorted(rows, key=lambda row: row[:2]):
        if op == "cleared":
            held = {key: since for key, since in held.items() if key[0] != worker}
        for block in hashes:
            if op == "stored":
                held[worker, block] = seq
            else:
                held.pop((worker, block), None)
    return sorted((*key, since) for key, since in held.items())


@pytest.mark.parametrize("snapshot_every", [1, 3])
def test_inventory_is_right_after_every_restart(spark, scratch_dir, snapshot_every):
    rng = random.Random(snapshot_every)
    rows = _events(rng)
    late = sorted(rows, key=lambda row: row[1] + rng.randint(0, 25))
    parts = [late[:50], late[40:90], late[90:130], late[130:]]
    arrived = []
    for number, part in enumerate(parts):
        arrived += part
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{number}")
        events = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/in/*")
        inventory_sink(events, f"{scratch_dir}/held", f"{scratch_dir}/state", snapshot_every).trigger(availableNow=True).start().awaitTermination()
        assert sorted(map(tuple, read_inventory(spark, f"{scratch_dir}/held").collect())) == _held(arrived)
    snapshots = {row.epoch for row in spark.read.parquet(f"{scratch_dir}/held/current").collect()}
    assert snapshots == set(range(len(parts) // snapshot_every + 1))
