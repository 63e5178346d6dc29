"""Text preparation held against brute force, round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promptframe.llm import exact_dedup, html_text, language_id, mixing, packing, quality, simhash, substring_dedup, token_files, toxicity

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size string"


def _texts(n: int = 150) -> list[str | None]:
    """Made-up texts: near copies, shared passages, repeated lines, and odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "né", "ru", "ß"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(30))
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", " ", "a b c", "É x", "é x", "<|endoftext|> x", "w " * 9000]
    while len(texts) < n:
        text = " ".join(word() for _ in range(rng.choice([3, 12, 40, 300])))
        roll = rng.random()
        if roll < 0.2:
            text = f"{text} {passage}\n{text}"
        elif roll < 0.4 and texts[-1]:
            text = texts[-1].upper() if roll < 0.25 else texts[-1] + " mi"
        texts.append(text)
    return texts


def _encoder() -> packing.Encoder:
    return packing.byte_bpe_encoder(*(os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(3 * i + 1, t, [None, "en", "fr"][i % 3], [None, "a", "b", "b"][i % 4], None, "x", "y") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies(docs, rows, none):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[_ascii_lower(text)].append(doc_id)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.group_copies(docs, salts=2).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_dedup.group_copies(none).count() == 0


def test_near_copies(docs, rows, none):
    prints = {i: simhash.text_fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:  # pass the smallest id on until nothing changes
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_copies(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.group_near_copies(none).count() == 0


def test_links_of_dense_and_spread_fingerprints():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 60), dtype=np.uint64)
    points = np.unique(np.concatenate([(centres[:, None] ^ flips).ravel(), rng.integers(0, 1 << 63, 3000, dtype=np.uint64)]))

    def parts(pairs: np.ndarray) -> set[frozenset[int]]:
        group = {int(p): {int(p)} for p in points}
        for a, b in pairs.tolist():
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [(int(p), int(q)) for i, p in enumerate(points) for q in points[i + 1 :][np.bitwise_count(points[i + 1 :] ^ p) <= 2]]
    want = parts(np.array(near, np.uint64))
    assert parts(simhash.links_within(points, leaf_size=32)) == want
    nodes = simhash.build_tree(points[::7], 4)
    dealt = [simhash.links_within(np.unique(own), leaf_size=32) for _, own in simhash.shards_of(points, nodes, 2)]
    assert parts(np.concatenate(dealt)) == want


def test_quality_counts(docs, rows, none):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.base_failed and r.kept)
    assert quality.judge_quality(none).count() == 0


def test_junk_is_told_from_plain_text_in_any_language(spark):
    # Made-up text: two languages with common words of their own, texts without a language, and junk without common words.
    rng = random.Random(3)
    common = {"xx": [f"ba{c}" for c in "abcdefghijklmnopqrst"], "yy": [f"zu{c}" for c in "abcdefghijklmnopqrst"]}
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    plain = lambda lang: " ".join(rng.choice(common[lang]) if rng.random() < 0.5 else letters(7) for _ in range(200))
    junk, symbols = (lambda: " ".join(letters(7) for _ in range(200))), (lambda: " ".join(letters(2).upper() + str(rng.random()) for _ in range(200)))
    rows = [(plain(lang), lang, True) for lang in common for _ in range(60)] + [(plain(lang), None, True) for lang in common for _ in range(5)]
    rows += [(plain("xx"), "rare", True)] + [(make(), lang, False) for make in (junk, symbols) for lang in ("xx", "yy", None, "rare")]
    docs = spark.createDataFrame([(i, *row[:2]) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert got == {i: row[2] for i, row in enumerate(rows)}


def test_common_words_and_characters_are_counted_as_they_stand(spark):
    # Made-up text: common words full of characters that mean something in a pattern, in upper case too.
    listed = sorted([".", "a", "a.", "a.c", "|", "\\q", "\\e", "(b", "b)", "[", "$", "^", "*", "é+", "d", "abc"])
    rng = random.Random(5)
    other = ["axc", "A", "A.C", "É+", "ab", "É", "\\E", "\\Q", "7", "٣", "#&", "😀", "x-y;"]
    texts = ["", "a", "a a\ta\x0ba ", *(rng.choice(["", " "]) + "".join(rng.choice(listed + other) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(80)) for _ in range(30))]
    docs = spark.createDataFrame([(i, text, lang) for i, text in enumerate(texts) for lang in ("xx", None)], "doc_id long, text string, lang string")
    common = spark.createDataFrame([("xx", listed, 1000)], "lang string, listed array<string>, total long")
    classes = [lambda c: unicodedata.category(c) == "Ll", lambda c: unicodedata.category(c) == "Lu", lambda c: unicodedata.category(c)[0] == "N",
               lambda c: c in " \t\n\x0b\f\r", lambda c: c in ".,;:?'\"()-"]
    for r in quality.text_measures(docs, common).collect():
        text = texts[r.doc_id]
        words = Counter(w.lower() for w in re.findall(WORD, text))
        counts, n = [words[w] for w in listed], sum(words.values())
        assert r.common == ([*counts, n - sum(counts)] if r.lang else [sum(counts), n - sum(counts)])
        sizes = [sum(map(one, text)) for one in classes]
        assert r.classes == [*sizes, len(text) - sum(sizes)]


def test_quality_reads_the_whole_text_once_for_all_character_classes(spark, docs, capsys):
    common = spark.createDataFrame([("en", ["mi"], 100)], "lang string, listed array<string>, total long")
    quality.text_measures(docs, common).explain()
    plan = capsys.readouterr().out
    assert "regexp_replace(left0" in plan and "regexp_replace(text" not in plan
    assert "xxhash64(slice(" not in plan  # a word is hashed once, not in each of its windows


def test_distance(spark):
    pair = lambda a, b: spark.range(1).select(quality.js_distance(F.lit(a), F.lit(b)).alias("d")).first().d
    assert pair([0.5, 0.5], [0.5, 0.5]) == 0 and pair([1.0, 0.0], [0.0, 1.0]) == 1
    assert abs(pair([1.0, 0.0], [0.5, 0.5]) - 0.5579) < 1e-3


def test_mix_reaches_its_targets(docs, rows, none):
    taken, sized = mixing.mix_sources(docs, shard_words=2000)
    pieces, sizes = taken.collect(), {r.doc_id: r for r in sized.collect()}
    words, by_source = Counter(), Counter()
    for p in pieces:
        words[p.doc_id] += p.n_words
        assert 0 <= p.first_word and p.first_word + p.n_words <= sizes[p.doc_id].size
    for doc_id, text, _, source, *_ in rows:
        assert sizes[doc_id].size == len(re.findall(WORD, text or "")) and words[doc_id] <= 3 * sizes[doc_id].size
        by_source[source] += words[doc_id]
    targets = {r[3]: sizes[r[0]].target for r in rows}
    assert all(abs(by_source[s] - t) <= 1 for s, t in targets.items())
    shards = Counter()
    for p in pieces:
        shards[p.shard] += p.n_words
    assert len(shards) > 4 and max(shards.values()) < 1.2 * min(shards.values())
    whole = {r[0]: r[1] for r in rows}
    for r in mixing.take_texts(docs, taken).collect():
        assert r.text == whole[r.doc_id] or " ".join(r.text.split()) in " ".join(whole[r.doc_id].split())
    assert mixing.mix_sources(none)[0].count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 10), (None, 80)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 70.0, "b": 30.0, "c": 30.0, None: 70.0}


def test_packing(docs, rows, none):
    encode = _encoder()
    got = packing.pack_documents(docs, encode, capacity=256).toPandas()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got.doc_id == doc_id].sort_values("piece")
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(own.start, own.length)] == list(own.ids_crc32)
        assert len(own) == -(-len(ids) // 256)
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256
    assert packing.pack_documents(none, encode).count() == 0


def test_packed_ids_are_those_of_the_vocabulary():
    # Made up for the test: the special token written out in the text, alone, in words and between spaces.
    texts = ["a page about <|endoftext|> marks", "<|endoftext|>", "x<|endoftext|>y  <|endoftext|>\n\n z <|ENDOFTEXT|> <|endoftext", " é's  12\t"]
    encode = _encoder()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [encode(t).tolist() for t in texts] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("run", [" ", "\n", "a", "\t x"])
def test_long_runs_are_encoded_whole(run):
    text = f"some {run * 1_200_000}words"
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert _encoder()(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(6))
def test_plan_needs_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 60, 400) if seed % 2 else np.r_[rng.integers(20, 60, 200), np.full(80, 30)]
    rows, n = packing.plan_sequences(dict(Counter(lengths.tolist())), 60)
    order = sorted(lengths.tolist(), reverse=True)
    rooms: list[int] = []
    for length in order:  # plain best-fit, one piece after the other
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(60 - length)
    assert -(-int(lengths.sum()) // 60) <= n <= len(rooms) + 1


def test_repeated_passages(docs, rows, none):
    first: dict[tuple, int] = {}
    split = {i: re.findall(WORD, t or "") for i, t, *_ in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][k : k + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, block_chars=20_000).collect()}
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), left)
    assert sum(r.n_removed for r in got.values()) > 300
    assert substring_dedup.remove_repeats(none).count() == 0


def test_plain_words_are_searched_for_added_tokens_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, encoder, searched = Tokenizer.from_file(path), token_files.WordEncoder(path), []
    search = encoder.added.search
    encoder.added = SimpleNamespace(search=lambda text: searched.append(text) or search(text))
    # Made up for the test: the second text has the end token written out in words.
    texts = ["Some plain WORDS, it's 12 cafés; çà et là don't", "some x<|endoftext|>y <|ENDOFTEXT|> more words"]
    for text, most in zip(texts, (1, 10)):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(searched) <= most


def test_token_files(spark, docs, rows, none, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", path)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    segments = [r.asDict() for r in spark.read.parquet(f"{scratch_dir}/tokens").collect()]
    start = 0
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        r = got[doc_id]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        segment = next(s for s in segments if doc_id in s["doc_ids"])
        assert token_files.read_document(segment, doc_id).tolist() == ids
        start += len(ids)
    assert sum(len(s["symbols"]) for s in segments) < 4 * start
    token_files.write_token_files(none, f"{scratch_dir}/empty", path)
    assert token_files.read_token_files(spark, f"{scratch_dir}/empty").count() == 0


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 50_000, 700)
    ids = np.concatenate([*(np.r_[passage, rng.integers(0, 50_000, 9)] for _ in range(40)), np.full(1000, 7), rng.integers(0, 30, 5000)]).astype(np.uint32)
    base, rounds, rules, lengths, symbols = token_files.compress(ids)
    assert token_files.expand(symbols, base, rounds, rules).tolist() == ids.tolist()
    assert max(Counter(zip(symbols.tolist(), symbols[1:].tolist())).values()) < token_files.LEAST_COUNT
    assert [len(token_files.expand(np.array([base + k], np.uint32), base, rounds, rules)) for k in range(len(rules))] == lengths.tolist()
    assert lengths.max() >= 256


def test_words_in_parts_have_the_ids_of_whole_texts():
    # Made up for the test: contractions, digits, marks, control characters and capitals of several scripts.
    texts = ["it's I'M they'll 'Tis 'stop'd x'S'T'Re ''s", "~!@#'s$%'LL 123abc4 <|endoftext|>x</w>", "a\x1fb \x1f c\x01\x7f\tcd\x0be", "İstanbul ΣΑΣ ΟΔΟΣ ﬁ é É's", ""]
    texts += ["a page about <|endoftext|> marks", "<|startoftext|>It's<|endoftext|><|EndOfText|> é<|endoftext|>é <|endoftext"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain = token_files.WordEncoder(path), Tokenizer.from_file(path)
    whole = plain.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(raw, "<u4").tolist() for raw in encoder.encode(texts)] == [e.ids for e in whole]


def test_accented_words_are_put_together_from_known_parts(monkeypatch):
    letters = [chr(i) for i in range(0xC0, 0x180)]
    texts = [f"{c} x{c}y,{c}{c}'s {c.upper()}'LL 1{c}2 ...{c}" for c in letters]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole = token_files.WordEncoder(path), Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    asked, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda some: asked.extend(some) or ids(some))
    assert [np.frombuffer(raw, "<u4").tolist() for raw in encoder.encode(texts)] == [e.ids for e in whole]
    # Only the two signs among the letters and the one that changes by more than its case need the whole tokenizer.
    assert {c for c in "".join(asked) if c in letters} == set("×÷İ")


def test_language_of_held_out_texts(spark):
    # Made-up text: each language draws on syllables of its own and some shared ones.
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "na"], "bb": ["sch", "ein", "mi", "ung"], "cc": ["é", "eau", "na", "oi"]}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    learn = [(text(lang, 40), lang) for lang in syllables for _ in range(60)] + [(None, "aa"), ("x", None)]
    reader = language_id.learn_reader(spark.createDataFrame(learn, "text string, lang string"))
    held = [(i, text(lang, rng.choice([3, 50, 2000])), lang) for i, lang in enumerate(list(syllables) * 20)]
    odd = [(100, None), (101, ""), (102, "12 !?")]
    found = {r.doc_id: r for r in language_id.identify_language(spark.createDataFrame([h[:2] for h in held] + odd, "doc_id long, text string"), reader).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in held) >= 58
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i, _ in odd)


def test_every_language_is_learnt_whatever_its_copies(spark):
    # Made-up text: two languages are one text each, repeated; the third has many texts.
    learn = [("ka lo mi", "aa")] * 2000 + [(f"eau na {i}", "bb") for i in range(300)] + [("ung sch ein", "cc")] * 2000 + [("", "dd")]
    reader = language_id.learn_reader(spark.createDataFrame(learn, "text string, lang string"), sample_texts=4)
    assert reader.languages == ["aa", "bb", "cc"]


def test_language_without_labelled_texts(spark, none):
    reader = language_id.learn_reader(none)
    assert language_id.identify_language(none, reader).count() == 0
    found = language_id.identify_language(spark.createDataFrame([(1, "ka lo")], "doc_id long, text string"), reader).collect()
    assert [tuple(r) for r in found] == [(1, "und", 0.0)]


def test_texts_without_letters_have_no_language(spark):
    reader = language_id.train_reader([b"ka lo mi", b"so te ru"] * 20, ["en", "fr"] * 20)
    texts = ["½ ² Ⅷ", "12 !?", "é", "字", "x²"]
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), reader).collect()}
    assert [found[i] == "und" for i in range(5)] == [True, True, False, False, False]


def test_gradients_of_the_recurrent_network():
    rng = np.random.default_rng(0)
    way = language_id.Direction(rng.normal(size=(24, 256)), rng.normal(0, 0.4, (24, 8)), rng.normal(size=(2, 8)))
    text, blame = rng.integers(0, 256, (5, 3)), rng.normal(size=(5, 8, 3))
    loss = lambda: float((way.learn(text, range(5))[0] * blame).sum())
    inputs, recurrent = way.gradients(text, way.learn(text, range(5))[1], blame)
    for weights, gradient, at in ((way.inputs, inputs, (3, text[1, 0])), (way.recurrent, recurrent, (10, 2)), (way.recurrent, recurrent, (20, 5))):
        weights[at] += 1e-5
        high = loss()
        weights[at] -= 2e-5
        low = loss()
        weights[at] += 1e-5
        assert abs((high - low) / 2e-5 - gradient[at]) < 1e-5


def test_toxic_words_are_found_in_held_out_texts(spark):
    # Made-up insults stand in for toxic words.
    rng = random.Random(3)
    plain = lambda n: [rng.choice("ka lo mi na ru te so".split()) + rng.choice("ben dor fin gul".split()) for _ in range(n)]

    def text(toxic: int, n: int) -> str:
        words = plain(n)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "zurbel" + rng.choice(["a", "en", "ig", "os"]))
        return " ".join(words)

    learn = [(i, text(i % 3 == 0, 60), int(i % 3 == 0)) for i in range(240)]
    tagger = toxicity.learn_tagger(spark.createDataFrame(learn, "doc_id long, text string, x int"), spark.createDataFrame([(i, y) for i, _, y in learn], "doc_id long, toxic int"))
    held = [(i, text(i % 2, rng.choice([15, 200, 3000])), i % 2) for i in range(60)] + [(100, None, 0), (101, "", 0)]
    rows = spark.createDataFrame(held, "doc_id long, text string, score int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(rows, tagger).collect()}
    assert all(found[i].predicted == y for i, _, y in held)
    for i, words, y in held:
        marked = [w for s in found[i].spans for w in (words or "").split()[s.start : s.end]]
        assert all(w.startswith("zurbel") for w in marked) and bool(marked) == bool(y)
    assert {r.doc_id for r in toxicity.keep_harmless(rows, tagger).collect()} == {i for i, _, y in held if not y}


def test_short_insults_are_learnt():
    # Made-up insults in comments of a few words.
    rng = random.Random(8)
    comment = lambda toxic: " ".join([*rng.choices("ka lo mi na ru te so ben dor".split(), k=rng.randint(1, 6)), *["zurbel"] * toxic])
    labels = [i % 2 for i in range(200)]
    tagger = toxicity.fit_tagger([comment(y) for y in labels], labels)
    predicted = toxicity._read([comment(0), comment(1), "zurbel", "ka lo " * 500, None], tagger)[1] >= 0.5
    assert predicted.tolist() == [False, True, True, False, False]


@pytest.mark.parametrize("labels", [[], [1] * 30, [0] * 30, [1, 0] * 15])
def test_nothing_is_toxic_without_evidence(spark, labels):
    texts = ["ka lo mi na ru", "te so ben dor fin gul"]
    known = spark.createDataFrame([(i, texts[i % 4 // 2]) for i in range(len(labels))], "doc_id long, text string")
    tagger = toxicity.learn_tagger(known, spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "", None, "so " * 9000])], "doc_id long, text string")
    assert {r.predicted for r in toxicity.score_toxicity(docs, tagger).collect()} == {0}
    assert toxicity.keep_harmless(docs, tagger).count() == 5
    assert toxicity.score_toxicity(docs.limit(0), tagger).count() == 0


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    steps, lengths = rng.normal(size=(2, 2)), np.array([4, 0, 1, 6])
    evidence = rng.normal(size=11)
    want, at = [], 0
    for n in lengths:
        own, total = np.zeros(n), 0.0
        for code in range(2**n if n else 0):
            tags = [code >> k & 1 for k in range(n)]
            weight = np.exp(sum(e * t for e, t in zip(evidence[at : at + n], tags)) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
            own, total = own + weight * np.array(tags), total + weight
        want += (own / total).tolist() if n else []
        at += n
    assert np.allclose(toxicity.marginals(evidence, lengths, steps), want)


def test_main_text_of_pages(spark):
    labeller = html_text.train_labeller()
    body = "<h1>Rain &amp; snow</h1><p>It  rained\n all<b>day</b>.<p>Then it&nbsp;snowed.<br>A lot &lt;3.</p>"
    around = ("<nav><ul><li><a href=x>Home</a></ul></nav><script>var a='<p>no</p>'</script><div class='ad'>Buy!</div>", "<footer>&copy; us</footer>")
    pages = [
        (1, "u", f"<html><head><title>t</title></head><body>{around[0]}<article>{body}</article>{around[1]}"),
        (2, "u", f"<body><header>Site</header><main><div class='content'>{body}</div></main><section class='comments'><p>Nice post</p></section><aside>More</aside></body>"),
        (6, "u", f"<html><head><title>T</title><meta charset=x><noscript><img src=x></noscript><article>{body}</article>{around[1]}"),
        (3, None, None), (4, "u", ""), (5, "u", "<nav><a href=x>only a menu</a></nav>"),
    ]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"), labeller).collect()}
    want = "Rain & snow It rained allday. Then it snowed. A lot <3."
    assert got == {1: want, 2: want, 6: want, 3: "", 4: "", 5: ""}


def test_tree_chances_equal_enumeration():
    model = html_text.Labeller({"a": 0.7, "b": -1.1, "c": 0.2}, [[0.5, -0.3], [-0.8, 0.9]])
    elements = [html_text.Element("x", p, [f]) for p, f in ((-1, "a"), (0, "b"), (0, "c"), (1, "a"), (1, "c"), (2, "b"))]
    own, total = np.zeros(6), 0.0
    for code in range(64):
        tags = [code >> k & 1 for k in range(6)]
        weight = np.exp(sum(model.weights[e.features[0]] * t for e, t in zip(elements, tags)) + sum(model.steps[tags[e.parent]][t] for e, t in zip(elements[1:], tags[1:])))
        own, total = own + weight * np.array(tags), total + weight
    assert np.allclose(model.chances(elements)[0], own / total)
