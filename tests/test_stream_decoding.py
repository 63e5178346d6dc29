"""Token streams decoded while they arrive, against decoding the whole response at once; texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from promptframe.streaming.decoding import TokenDecoder, byte_tokens, cut_at_stop, decode_tokens

ROCKS = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
SCHEMA = "rid string, seq int, ts timestamp, token_ids array<int>, finished boolean, stop array<string>, keep_stop boolean"
STOPS = ["aab", "é!", "ab"]


def _whole(raw: bytes, stops: list[str], keep: bool) -> str:
    settled, held, _ = cut_at_stop(raw.decode("utf-8", "replace"), stops, keep)
    return settled + held


@pytest.mark.parametrize("stops", [[], STOPS])
@pytest.mark.parametrize("keep", [False, True])
def test_every_cut_gives_the_whole_text(stops, keep):
    rng = random.Random(3)
    for _ in range(300):
        raw = "".join(rng.choice(["a", "b", "é", "!", "字", "🙂"]) for _ in range(rng.randint(0, 12))).encode()
        raw += rng.choice([b"", b"\xe5\xad"])  # some break off inside a character
        state = {"bytes": b"", "held": "", "closed": False, "stops": stops, "keep": keep}
        decoder, text, at = TokenDecoder(byte_tokens, 1), "", 0
        while not state["closed"]:
            end = at + rng.randint(0, 4)
            tokens = [*raw[at:end]] + [256] * (end > len(raw) and rng.random() < 0.5)
            text, at = text + decoder._decode(state, tokens, end > len(raw)), end
        assert text == _whole(raw, stops, keep), raw


def test_deltas_of_a_stream(spark, tmp_path):
    rng, start, rows, want = random.Random(5), datetime(2026, 5, 4), [], {}
    for rid in map(str, range(10)):
        raw = "".join(rng.choice(["a", "b", "é", "!", "字"]) for _ in range(20)).encode()
        stops, ends = STOPS if rid > "4" else None, rid not in ("3", "7")
        parts = [raw[at : at + 3] for at in range(0, len(raw), 3)]
        rows += [(rid, k, start + timedelta(minutes=k), list(part), ends and k == len(parts) - 1, stops, rid > "6") for k, part in enumerate(parts)]
        want[rid] = _whole(raw, stops or [], rid > "6")
    rows += rows[:20]
    rng.shuffle(rows)
    end = [("end", 0, start + timedelta(days=1), [], True, None, False)]
    for number, part in enumerate([rows[:40], rows[40:], end]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{number}")
    before = spark.conf.get(ROCKS[0])
    spark.conf.set(*ROCKS)
    try:
        stream = decode_tokens(spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*"))
        query = stream.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/state")
        query.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(ROCKS[0], before)
    got, final = defaultdict(str), defaultdict(list)
    for row in spark.read.parquet(f"{tmp_path}/out").where("rid <> 'end'").orderBy("rid", "delta_idx").collect():
        got[row.rid] += row.delta
        final[row.rid].append(row.final)
    assert got == want and all(flags[-1] and sum(flags) == 1 for flags in final.values())
