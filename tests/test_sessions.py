"""Session trees in batch against the streaming tracker, and shared prefixes against counting by hand."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from promptframe.operators.sessions import resolve_sessions
from promptframe.operators.warmup import rank_shared_prefixes, write_warmup_requests
from promptframe.streaming.sessions import SessionTree, track_sessions

SCHEMA = "rid string, session_id string, parent_rid string, session_offset int, replace boolean, at timestamp, {0} finished boolean, drop_output boolean"


def test_random_trees_equal_replay_in_arrival_order(spark):
    rng, rows, seen = random.Random(5), [], defaultdict(list)
    for i in range(400):
        session, rid = f"s{rng.randrange(12)}", f"r{rng.randrange(10**6):06d}-{i}"
        known = seen[session][-6:] + ["unknown"]
        parent = None if not seen[session] or rng.random() < 0.08 else rng.choice(known)
        at = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i // 2)  # pairs arrive at the same time
        rows.append((rid, session, parent, rng.choice([None, 0, 3]), rng.choice([None, False, False, True]), at, rng.choice([None, "ab", "xyz"]), rng.choice([None, "", "12"]), rng.random() < 0.9, rng.choice([None, False, True])))
        seen[session].append(rid)
    trees, expected = defaultdict(SessionTree), {}
    for rid, session, parent, offset, replace, _, text, output, finished, drop in sorted(rows, key=lambda r: (r[5], r[0])):
        _, status, context, depth = trees[session].add(rid, parent, text, offset, bool(replace), output, finished, bool(drop))
        expected[rid] = (status, context, depth)
    shuffled = rng.sample(rows, len(rows))
    got = resolve_sessions(spark.createDataFrame(shuffled, SCHEMA.format("input string, output string,"))).collect()
    assert len(got) == len(rows)
    assert {r.rid: (r.status, r.context, r.depth) for r in got} == expected
    assert {"ok", "aborted"} == {r.status for r in got}


def test_streamed_contexts_equal_the_batch_result(spark, scratch_dir):
    """Sessions cut into micro-batches anywhere, with repeated deliveries."""
    rng, rows, start = random.Random(8), [], dt.datetime(2024, 1, 1)
    for i in range(60):
        earlier = [row[0] for row in rows if row[1] == f"s{i % 3}"]
        parent = rng.choice([*earlier[-4:], "unknown"]) if earlier and rng.random() < 0.9 else None
        rows.append((f"r{i}", f"s{i % 3}", parent, rng.choice([None, 4]), rng.random() < 0.1, start + dt.timedelta(minutes=i), f"q{i} ", rng.random() < 0.9, rng.random() < 0.2))
    replies = spark.createDataFrame([(f"r{i}", f"a{i} ") for i in range(0, 60, 2)], "rid string, output string")
    schema = "rid string, session_id string, parent_rid string, session_offset int, replace boolean, submitted_at timestamp, text string, finished boolean, drop_output boolean"
    end = ("end", "end", None, None, False, start + dt.timedelta(days=30), "", True, False)
    for k, part in enumerate([rows[:20], rows[17:35], rows[35:], [end]]):
        spark.createDataFrame(part, schema).withColumn("input_ids", F.lit(None).cast("array<int>")).coalesce(1).write.parquet(f"{scratch_dir}/in/{k}")
    given = spark.read.parquet(f"{scratch_dir}/in/*")
    stream = spark.readStream.schema(given.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in/*")
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    spark.conf.set(store, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        events = track_sessions(stream, replies).writeStream.format("parquet").option("path", f"{scratch_dir}/out").option("checkpointLocation", f"{scratch_dir}/state")
        events.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(store, before)
    got = spark.read.parquet(f"{scratch_dir}/out").where("session_id <> 'end'").collect()
    asked = given.distinct().where("rid <> 'end'").withColumnsRenamed({"submitted_at": "at", "text": "input"}).join(replies, "rid", "left")
    want = {r.rid: (r.status, r.context, r.depth) for r in resolve_sessions(asked).collect()}
    told = [r for r in got if r.event != "close"]
    assert {r.rid: (r.status, r.context, r.depth) for r in told} == want
    assert sum(r.event == "close" for r in got) == 3 and any("a" in (r.context or "") for r in told)


def test_outputs_of_parents_in_token_ids(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    rows = [
        ("a", "s", None, None, False, at(0), [1, 2], [3], True, False),
        ("b", "s", "a", 0, False, at(1), [4], None, False, False),
        ("c", "s", "a", None, False, at(2), [5], [6], True, True),
        ("d", "s", "b", None, False, at(3), [7], [8], True, False),  # b has not finished
        ("e", "s", "b", 3, True, at(4), [9], [], True, False),  # but may be replaced
        ("f", "t", "a", None, False, at(5), [9], [], True, False),  # a is in another session
    ]
    table = spark.createDataFrame(rows, SCHEMA.format("input array<int>, output array<int>,"))
    got = {r.rid: r.context for r in resolve_sessions(table).collect()}
    assert got == {"a": [1, 2], "b": [1, 2, 3, 4], "c": [1, 2, 5], "d": None, "e": [1, 2, 3, 9], "f": None}


def test_shared_prefixes_and_their_requests(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(i % 2, f"r{i:03d}", [rng.choice([7, 8]) for _ in range(rng.randrange(9))]) for i in range(120)] + [(0, "x", None), (1, "r000", [7] * 30)]
    having = defaultdict(list)
    for source, rid, ids in rows:
        for n in range(2, len(ids or []) + 1, 2):
            having[tuple(ids[:n])].append((rid, source))
    listed = []
    for prefix, owners in having.items():
        longer = [len(o) for p, o in having.items() if len(p) == len(prefix) + 2 and p[: len(prefix)] == prefix]
        if len(owners) > 1 and len(owners) not in longer:
            listed.append((-len(prefix) * (len(owners) - 1), len(prefix), *min(owners), len(owners), prefix))
    sequences = spark.createDataFrame(rows, "source int, rid string, ids array<int>")
    ranked = rank_shared_prefixes(sequences, block_size=2)
    got = [(-r.saved_tokens, r.n_tokens, r.first_rid, r.source, r.requests) for r in ranked.orderBy("rank").collect()]
    assert got == [row[:5] for row in sorted(listed)]
    write_warmup_requests(ranked, sequences, f"{scratch_dir}/warmup")
    written = spark.read.parquet(f"{scratch_dir}/warmup").orderBy("rank").collect()
    assert [tuple(r.input_ids) for r in written] == [row[5] for row in sorted(listed)]
