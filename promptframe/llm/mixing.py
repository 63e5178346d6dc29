"""Mixing sources to target weights with a hypergeometric splitting tree.

Every source is a stream of words: its documents in a random but repeatable order,
repeated when the mix needs more than the source has.  The mix takes the start of
each stream, cut into blocks of equal size.  A binary tree deals the blocks to output
shards: at each node half of all blocks go left, drawn without replacement, so the
split of every source follows the multivariate hypergeometric distribution and no
block is lost or drawn twice.  A shard then shuffles what it got.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.common import words
from promptframe.tables import cut_lineage

MAX_REPEATS = 3
#: Weights of the sources in their order, repeating.
WEIGHTS = (1, 2, 3)
SEED = 17
#: Words that a shard should hold, the most shards, and the blocks dealt for each shard.
SHARD_WORDS = 1_000_000
MAX_SHARDS = 4096
SHARD_BLOCKS = 256
#: Documents that one stretch of a source's order should hold.
STRETCH_ROWS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from every source: its weight's share of all words.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Sources are taken
    in code-point order, null last.  No target is above ``max_repeats`` times its
    source's size; what a source cannot give is shared among the others by weight.
    Returns both columns with ``source_no`` (from 0) and ``target``.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*map(F.lit, weights))
    ranked = sizes.withColumn("source_no", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", "source_no")
    # Raise one common level; a source is full once level * weight reaches its limit.
    filled = (
        ranked.withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("given", F.sum("most").over(filling))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(filling))
        .withColumn("full", F.col("given") + F.col("full_at") * F.col("open_weight") < F.col("total"))
        .withColumn("left", F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything))
        .withColumn("level", F.col("left") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    )
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight"))
    return filled.select("source", "source_size", "source_no", target.cast("double").alias("target"))


def _chance(*parts: Column) -> Column:
    """A repeatable number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *parts), 11) / F.lit(float(1 << 53))


def _halve(node: Column, quotas: Column) -> Column:
    """Draw half of a node's blocks without replacement; per source, what goes left and right."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda n, q: n + q.blocks)

    def draw(state: Column, quota: Column) -> Column:
        # One block after the other: left while its chance falls among the places left over.
        after = F.aggregate(
            F.when(quota.blocks > 0, F.sequence(F.lit(1).cast("long"), quota.blocks)).otherwise(F.array().cast("array<long>")),
            F.struct(state.places.alias("places"), state.rest.alias("rest")),
            lambda s, i: F.struct(
                (s.places - F.when(_chance(node, quota.source_no, i) * s.rest < s.places, 1).otherwise(0)).alias("places"),
                (s.rest - 1).alias("rest"),
            ),
        )
        return F.transform(
            F.array(after),
            lambda a: F.struct(
                a.places.alias("places"),
                a.rest.alias("rest"),
                F.concat(
                    state.split,
                    F.array(
                        F.struct(
                            quota.source_no.alias("source_no"),
                            (state.places - a.places).alias("left"),
                            (quota.blocks - state.places + a.places).alias("right"),
                        )
                    ),
                ).alias("split"),
            ),
        )[0]

    start = F.struct(
        F.floor(total / 2).alias("places"),
        total.alias("rest"),
        F.array().cast("array<struct<source_no:int,left:bigint,right:bigint>>").alias("split"),
    )
    return F.aggregate(quotas, start, draw, lambda s: s.split)


def deal_blocks(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal every source's ``blocks`` to 2 ** levels shards through the splitting tree.

    ``quotas`` has ``source_no`` and ``blocks``.  Returns ``shard``, ``source_no``,
    ``first_block`` and ``blocks``: ranges that do not overlap and cover each quota.
    """
    nodes = quotas.groupBy().agg(
        F.lit(0).cast("long").alias("node"),
        F.array_sort(F.collect_list(F.struct(F.col("source_no").cast("int").alias("source_no"), F.col("blocks").cast("long").alias("blocks")))).alias("quotas"),
    )
    for _ in range(levels):
        side = lambda name: F.transform("split", lambda s: F.struct(s.source_no.alias("source_no"), s[name].alias("blocks")))
        nodes = (
            nodes.select("node", _halve(F.col("node"), F.col("quotas")).alias("split"))
            .select(F.explode(F.array(F.struct((F.col("node") * 2).alias("node"), side("left").alias("quotas")), F.struct((F.col("node") * 2 + 1).alias("node"), side("right").alias("quotas")))).alias("n"))
            .select("n.node", "n.quotas")
        )
    dealt = nodes.select(F.col("node").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.source_no", "q.blocks").where("blocks > 0")
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0)))


def _streams(sized: DataFrame, sources: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """``at``: words of its source before each document, in a repeatable random order.

    The order goes by stretches of a few thousand documents, so that a source with a
    third of all rows is summed in many tasks.  ``keys`` names the id and, if there is one,
    the column that tells rows with the same id apart; it also places rows without an id.
    """
    unnamed = [F.when(F.col("doc_id").isNull(), F.col(k)) for k in keys[1:]]
    placed = sized.join(sources.select("source", "source_no", "source_size", "target"), sized.source.eqNullSafe(sources.source)).select(
        *keys, "size", "source_no", "source_size", "target", F.xxhash64(F.lit(SEED), "doc_id", *unnamed).alias("draw")
    ).withColumn("stretch", F.pmod("draw", F.lit(rows // STRETCH_ROWS + 1)))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("source_no", "stretch").agg(F.sum("size").alias("words")).select(
        "source_no", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("source_no", "stretch").orderBy("draw", "doc_id", "size", *keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(stretches, ["source_no", "stretch"]).select(
        *keys, "size", "source_no", "source_size", "target", (F.col("base") + F.col("inner")).alias("at")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shard_words: int = SHARD_WORDS,
    row_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """What the mix takes from every document, and the targets it follows.

    The first frame has one row per stretch of a document that a shard takes:
    ``doc_id``, ``shard``, ``place`` (sort by it within the shard), ``first_word`` and
    ``n_words``.  A document is taken up to ``max_repeats`` times; only those at the end
    of a block range are cut.  The second frame has ``doc_id``, ``size``, ``source_size``
    and ``target`` for every input row.  A null or blank text has size 0 and is never
    taken; a null source is a source of its own.  Rows that repeat an id are mixed each
    on its own and share that id in the result; ``row_col`` names a column that tells them
    apart, which both frames then have as ``row_id``.  Other columns are not carried.
    """
    keys = ["doc_id", "row_id"] if row_col else ["doc_id"]
    sized = cut_lineage(
        docs.select(
            *(F.col(c).alias(k) for k, c in zip(keys, (id_col, row_col))),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        )
    )
    sources = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    rows, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    levels = max(0, math.ceil(math.log2(min(MAX_SHARDS, max(1, total / shard_words)))))
    block_words = max(1, total // (SHARD_BLOCKS << levels))
    streams = _streams(sized, sources, rows, keys)

    ends = sources.select("source_no", F.round("target").cast("long").alias("end"))
    quotas = ends.select("source_no", F.ceil(F.col("end") / block_words).cast("long").alias("blocks"))
    cell = block_words * SHARD_BLOCKS  # stretch of a stream within which ranges and documents are matched
    cells = lambda first, last: F.explode(F.sequence(F.floor(first / cell), F.floor((last - 1) / cell)))
    ranges = (
        deal_blocks(quotas, levels)
        .join(ends, "source_no")
        .select("source_no", "shard", (F.col("first_block") * block_words).alias("from"), F.least("end", (F.col("first_block") + F.col("blocks")) * block_words).alias("to"))
        .where(F.col("from") < F.col("to"))
        .select("*", cells(F.col("from"), F.col("to")).alias("cell"))
    )
    copies = (
        streams.where("size > 0")
        .select(*keys, "size", "source_no", "target", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.col("at") + k * F.col("source_size"))).alias("at"))
        .where(F.col("at") < F.round("target"))
        .select(*keys, "size", "source_no", "at", cells(F.col("at"), F.col("at") + F.col("size")).alias("cell"))
    )
    first = F.greatest("at", "from", F.col("cell") * cell)
    last = F.least(F.col("at") + F.col("size"), F.col("to"), (F.col("cell") + 1) * cell)
    taken = (
        copies.join(ranges, ["source_no", "cell"])
        .where(first < last)
        .select(*keys, "shard", F.xxhash64(F.lit(SEED), "shard", "doc_id", "at").alias("place"), (first - F.col("at")).alias("first_word"), (last - first).alias("n_words"))
    )
    return taken, streams.select(*keys, "size", "source_size", "target")


def take_texts(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Rows of ``docs`` as the mix takes them, once for every stretch, in shuffled order within the shards.

    A stretch that covers its document keeps the text as it is; of a cut one the taken
    words remain, joined by single spaces.  All columns of ``docs`` are kept.  Rows are
    found by ``row_col`` if the mix was given one, else by id.
    """
    stretch = taken.select(F.col("row_id" if row_col else "doc_id").alias("_id"), F.struct("shard", "place", "first_word", "n_words").alias("_taken"))
    own = words(F.col(text_col))
    part = F.when((F.col("_taken.first_word") == 0) & (F.col("_taken.n_words") == F.size(own)), F.col(text_col)).otherwise(
        F.array_join(F.slice(own, (F.col("_taken.first_word") + 1).cast("int"), F.col("_taken.n_words").cast("int")), " ")
    )
    rows = docs.join(stretch, F.col(row_col or id_col) == F.col("_id")).withColumn(text_col, part)
    return rows.repartition(F.col("_taken.shard")).sortWithinPartitions("_taken.shard", "_taken.place").drop("_id", "_taken")
