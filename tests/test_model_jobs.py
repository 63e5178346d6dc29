"""Model-backed jobs with a backend whose answers can be worked out by hand."""

from __future__ import annotations

from promptframe.operators import inference
from promptframe.plans import inference as jobs


def _scripted():
    # Defined in here, so that Spark sends the class itself to its workers.
    class ScriptedBackend:
        """Replies and scores that follow from the words of a prompt."""

        def generate(self, prompts, params):
            def reply(prompt, p):
                if p.get("regex"):
                    return "10" if "good" in prompt else "eleven"
                if "Judge" in prompt:
                    return "good" if "fine" in prompt else "bad"
                # The last stage answers with the first plan's number, so plans must be seen.
                return f"{prompt.count('Plan 1:')} seen" if "Answer" in prompt else "noted"

            return [{"text": reply(p, q), "finish_reason": "stop", "prompt_tokens": 0, "completion_tokens": 0, "cached_tokens": 0} for p, q in zip(prompts, params)]

        def logprobs(self, texts, top=0):
            return [[(w, -float(len(w)), [(w, -float(len(w)))][:top]) for w in (t or "").split()] for t in texts]

        def score(self, pairs):
            return [float(len(set(q.split()) & set(d.split()))) for q, d in pairs]

    return ScriptedBackend()


BACKEND = _scripted()


def test_only_the_continuation_is_scored(spark):
    rows = spark.createDataFrame([(1, "a bb", "ccc d"), (2, "", "ee"), (3, None, "f")], "i int, p string, c string")
    got = inference.continuation_logprobs(rows, BACKEND, "p", "c", keep=("i",), top=1).orderBy("i", "pos").collect()
    assert [(r.i, r.pos, r.token, r.logprob) for r in got] == [(1, 0, "ccc", -3.0), (1, 1, "d", -1.0), (2, 0, "ee", -2.0), (3, 0, "f", -1.0)]
    assert all(r.top[0].token == r.token for r in got)


def test_texts_are_scored_in_small_calls(spark):
    class CountingBackend:
        """Scores every position by the size of the call it came in."""

        def logprobs(self, texts, top=0):
            return [[(w, float(sum(map(len, texts))), []) for w in t.split()] for t in texts]

    rows = spark.range(2000).coalesce(1).selectExpr("id", "repeat('ab ', 300) AS p", "'c' AS c")
    sizes = [r.logprob for r in inference.continuation_logprobs(rows, CountingBackend(), "p", "c", keep=("id",)).collect()]
    assert len(sizes) == 2000
    assert max(sizes) <= 1.1 * inference.SCORED_BYTES


def test_overall_score_comes_from_the_judgements(spark):
    docs = spark.createDataFrame([(1, "fine text"), (2, "poor text")], "doc_id long, text string")
    got = {r.doc_id: (r["values"], r.overall) for r in jobs.judge_documents(docs, BACKEND).collect()}
    assert got == {1: (["good"] * 3, 10), 2: (["bad"] * 3, None)}


def test_every_stage_sees_the_replies_before_it(spark):
    items = spark.createDataFrame([(1, "Q")], "item_id long, state string")
    got = jobs.branch_search(items, 2, BACKEND).collect()
    # Half of the 16 leaves stand on the first plan; the tie goes to the leaf seen first.
    assert [(r.item_id, r.answer, r.votes) for r in got] == [(1, "1", 8)]


def test_candidates_are_ranked_and_read_in_order(spark):
    queries = spark.createDataFrame([(1, "red fox"), (2, " ")], "query_id long, query string")
    docs = spark.createDataFrame([(1, "a fox"), (2, "red fox"), (3, "fox b"), (4, "other"), (5, None)], "doc_id long, document string")
    pairs = spark.createDataFrame([(1, d, k) for k, d in enumerate((5, 3, 2, 1))] + [(2, 4, 0)], "query_id long, doc_id long, place int")
    got = jobs.rerank_documents(queries, docs, pairs, BACKEND).orderBy("rank").collect()
    assert [(r.query_id, r.doc_id, r.rank) for r in got] == [(1, 2, 1), (1, 1, 2), (1, 3, 3)]
    assert jobs.answer_over_documents(queries, docs, pairs, 2, BACKEND).count() == 2
