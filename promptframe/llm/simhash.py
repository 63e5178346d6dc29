"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A tree built from a bounded sample of fingerprints deals all fingerprints to shards:
every node splits by the Hamming distance to its vantage point.  A fingerprint that
lies within the link distance of a border goes to both sides, so by the triangle
inequality each close pair meets in some shard.  A shard goes on splitting its own
fingerprints the same way and compares the small rests pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.batches import slices
from promptframe.tables import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints that a shard of the top tree should hold, and those compared pair by pair.
SHARD_SIZE = 8192
LEAF_SIZE = 256
#: Bound of the sample from which the top tree is built.
SAMPLE_SIZE = 65536


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(bits), 255):  # as many as a byte can count
        ones += bits[i : i + 255].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, whatever its type, and ``bits``, the fingerprint as a signed long, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, "text")):
            bits = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _split(points: np.ndarray, pivot: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points inside and outside; those just inside the border are in both."""
    distance = np.bitwise_count(points ^ pivot)
    return distance <= radius, distance.astype(np.int16) > radius - max_bits


def build_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage point and median radius of each node, in heap order; 2 ** depth shards."""
    nodes, members = [], [sample]
    for _ in range(depth):
        below = []
        for points in members:
            pivot = points[0] if len(points) else np.uint64(0)
            distance = np.bitwise_count(points ^ pivot)
            radius = int(np.median(distance)) if len(points) else 32
            nodes.append((int(pivot), radius))
            below += [points[distance <= radius], points[distance > radius]]
        members = below
    return nodes


def shards_of(points: np.ndarray, nodes: list[tuple[int, int]], max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shard number and the points that belong to it or reach over its border."""
    todo = [(0, points)]
    while todo:
        at, own = todo.pop()
        if not len(own):
            continue
        if at >= len(nodes):
            yield at - len(nodes), own
            continue
        inside, outside = _split(own, np.uint64(nodes[at][0]), nodes[at][1], max_bits)
        todo += [(2 * at + 1, own[inside]), (2 * at + 2, own[outside])]


def _compare(points: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join what lies within max_bits, found by comparing all the given points."""
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits
    if near.sum() == len(points):
        return []
    label, last = np.arange(len(points)), None
    while last is None or (label != last).any():
        last = label
        label = np.where(near, label[None, :], len(points)).min(1)
    linked = label != np.arange(len(points))
    return [np.stack([points[linked], points[label[linked]]], 1)]


def links_within(points: np.ndarray, max_bits: int = MAX_BITS, leaf_size: int = LEAF_SIZE) -> np.ndarray:
    """Pairs of distinct points, at most about one a point, that connect all points within max_bits of each other."""
    found, todo = [], [points]
    while todo:
        own = todo.pop()
        if len(own) <= leaf_size:
            found += _compare(own, max_bits)
            continue
        distance = np.bitwise_count(own ^ own[len(own) // 2])
        radius = int(np.median(distance))
        inside, outside = _split(own, own[len(own) // 2], radius, max_bits)
        if inside.all() or outside.all():
            # All lie in a narrow ring or ball: split at its least crowded border instead.
            counts = np.bincount(distance, minlength=65)
            crossing = [counts[max(0, r - max_bits + 1) : r + 1].sum() for r in range(64)]
            sizes = np.cumsum(counts)[:64]
            useful = [r for r in range(64) if 0 < sizes[r] < len(own) and len(own) - sizes[r] + crossing[r] < len(own)]
            if not useful:
                rows = [np.bitwise_count(own ^ p) <= max_bits for p in own]
                found += [np.stack([own[near], np.full(near.sum(), p)], 1) for near, p in zip(rows, own)]
                continue
            radius = min(useful, key=lambda r: crossing[r])
            inside, outside = _split(own, own[len(own) // 2], radius, max_bits)
        todo += [own[inside], own[outside]]
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def _shard_linker(max_bits: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        pairs = links_within(np.unique(shard["bits"].to_numpy().view(np.uint64)), max_bits).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within max_bits of each other.

    ``distinct`` holds every fingerprint once in ``bits``.  A shard returns a link or
    two for each of its members instead of all pairs of a dense group.
    """
    n = distinct.count()
    depth = max(0, min(int(np.ceil(np.log2(max(1, n) / SHARD_SIZE))), int(np.log2(SAMPLE_SIZE)) - 4))
    nodes: list[tuple[int, int]] = []
    if depth:
        part = max(1, -(-n // SAMPLE_SIZE))
        chosen = distinct.where(F.pmod(F.xxhash64("bits"), F.lit(part)) == 0).orderBy("bits").limit(SAMPLE_SIZE)
        nodes = build_tree(np.random.default_rng(SEED).permutation(chosen.toPandas()["bits"].to_numpy().view(np.uint64)), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own in shards_of(batch["bits"].to_numpy().view(np.uint64), nodes, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), shard, np.int32)), pa.array(own.view(np.int64))], ["shard", "bits"])

    return distinct.select("bits").mapInArrow(deal, "shard int, bits long").groupBy("shard").applyInPandas(_shard_linker(max_bits), "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """Component of every linked value: ``a`` and ``root``, the smallest value it reaches.

    Rounds of passing the smallest known value along the links, each followed by a
    jump to that value's own smallest; the number of rounds grows with the logarithm
    of the longest chain in practice.
    """
    both = cut_lineage(links.union(links.select("b", "a")).distinct())
    roots = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
    while True:
        lowest = both.join(roots.select(F.col("a").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        near = roots.join(lowest, "a").select("a", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        jump = roots.select(F.col("a").alias("root"), F.col("root").alias("further"))
        step = cut_lineage(near.join(jump, "root").select("a", F.least("root", "further").alias("root"), "old"))
        roots = step.select("a", "root")
        if step.where("root <> old").isEmpty():
            return roots


def group_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and group of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and a
    group is what links reach.  Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  A null, empty or blank text has
    fingerprint zero and links like any other; other columns are not carried.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    classes = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connect(close_links(classes, max_bits)).withColumnRenamed("a", "bits")
    linked = classes.join(roots, "bits")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(lowest, "root").select("bits", "component_id")
    components = classes.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(components, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
