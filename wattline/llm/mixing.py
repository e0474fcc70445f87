"""Mixing sources to target weights: documents are packed into fixed-length
blocks per source, output shards draw how many blocks they take of each source,
and drawn slots are joined with blocks through pseudorandom permutations."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wattline.llm.batches import map_columns, stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def running_total(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows``, one per place, with ``name``: the sum of ``column`` over all smaller places.

    Summed within spans of places first, so that no task gets all rows.
    """
    rows = rows.withColumn("_span", F.expr("place div 4096"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(column).over(before(Window.partitionBy("_span").orderBy("place"))), F.lit(0))
    bases = rows.groupBy("_span").agg(F.sum(column).alias("_sum")).select(
        "_span", F.coalesce(F.sum("_sum").over(before(Window.orderBy("_span"))), F.lit(0)).alias("_base"))
    return rows.withColumn("_within", within).join(bases, "_span").withColumn(name, F.col("_base") + F.col("_within")).drop(
        "_span", "_within", "_base")


def located(points: DataFrame, ranges: DataFrame, start: str, length: str, cell: int = 64) -> DataFrame:
    """Each row of ``points`` with the row of ``ranges`` in which its ``point`` lies; ranges don't overlap.

    Both sides meet by cells of the number line. A long range is cut into
    chunks first and those into cells, in several tasks.
    """
    chunk = cell * 16_384
    last = f"({start} + {length} - 1)"
    chunks = (ranges.where(F.col(length) > 0)
              .withColumn("_chunk", F.explode(F.expr(f"sequence({start} div {chunk}, {last} div {chunk})"))).repartition("_chunk"))
    cells = chunks.withColumn("_cell", F.explode(F.expr(
        f"sequence(greatest({start}, _chunk * {chunk}) div {cell}, least({last}, _chunk * {chunk} + {chunk - 1}) div {cell})")))
    # The merge hint: cells are far more than the ranges that their size would be guessed from.
    return (points.withColumn("_cell", F.expr(f"point div {cell}")).hint("merge").join(cells, "_cell")
            .where(f"point >= {start} AND point <= {last}").drop("_cell", "_chunk"))


def fill_level(sources: DataFrame, max_repeats: float) -> float:
    """Words to take per unit of weight, so that the sources together give as many words as they have.

    No source gives more than ``max_repeats`` times its ``source_size``; what a
    full one can't give raises the level of the others. Sources that share a
    weight are counted together, in whole numbers, so that reruns agree.
    """
    level = 0.0
    while True:
        full = F.col("source_size") * float(max_repeats) <= F.col("weight") * level
        kinds = sources.where("source_size > 0").groupBy("weight").agg(
            F.count_if(~full).alias("open"), F.sum("source_size").alias("all"),
            F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)).alias("full")).orderBy("weight").collect()
        total = sum(k["all"] for k in kinds)
        shares = sum(k["weight"] * k["open"] for k in kinds)
        raised = (total - max_repeats * sum(k["full"] for k in kinds)) / shares if shares else level
        if raised <= level:
            return level
        level = raised


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Position of each ``index`` under a pseudorandom permutation of range(size) that ``key`` chooses.

    A four-round Feistel network permutes the next power of four; positions
    outside the range are permuted again until they fall inside.
    """
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    open_ = np.arange(len(index))
    while len(open_):
        h, m = half[open_], mask[open_]
        left, right = out[open_] >> h, out[open_] & m
        for turn in range(4):
            x = (right + key[open_].astype(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
            x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ x >> np.uint64(31)) & m)
        out[open_] = left << h | right
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


@dataclass
class Mix:
    """Plan of a mix. All tables carry ``place``, the position of the source in code-point order.

    sources: place, source, source_size, target, blocks, slots (one row per source).
    sizes: doc_id, text_key, place, size, start (first word's offset within the source's words).
    slots: shard, slot, place, block - one row per output block; a shard's slots are in random order.
    """

    block_words: int
    sources: DataFrame
    sizes: DataFrame
    slots: DataFrame


def _numbered_sources(sizes: DataFrame) -> DataFrame:
    """(place, source, source_size) of every source, places counted from 0 by code point, NULL last."""
    ordered = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                     .orderBy(F.col("source").asc_nulls_last()).withColumn("row", F.monotonically_increasing_id()), "mix-ordered-sources")
    # The number's upper part is the sorted partition, the lower 33 bits count its rows.
    parts = ordered.groupBy(F.shiftright("row", 33).alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return (ordered.withColumn("part", F.shiftright("row", 33)).join(bases, "part")
            .select((F.col("base") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))).alias("place"), "source", "source_size"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, block_words: int = 64,
             shard_slots: int = 16_384, seed: int = 1) -> Mix:
    """Plan a mix of all ``docs`` as large as the documents together.

    Sources (NULL last) get the ``weights`` in turn. A document's words are its
    runs of non-blank characters; documents follow each other in a fixed
    pseudorandom order that depends on their id and text only, so that reruns
    agree. No block is taken more than ``max_repeats`` times. Sources may be as
    many as documents: their table stays distributed.
    """
    raw = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("text_key"),
                      F.col("text").cast("binary").alias("text"))
    sizes = stored(map_columns(raw, ["text"], {"size": "long"}, lambda texts: [[len((t or b"").split()) for t in texts]],
                               keep=["doc_id", "source", "text_key"]), "mix-sizes")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = stored(_numbered_sources(sizes).withColumn("weight", weight), "mix-weights")
    level = fill_level(sources, max_repeats)
    blocks = F.expr(f"(source_size + {block_words - 1}) div {block_words}")
    # A source's last block is short: count slots by the words that a block of it holds on average.
    wanted = F.rint(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))).cast("long")
    sources = stored(sources.withColumn("target", F.least(F.col("source_size") * float(max_repeats), F.col("weight") * level))
                     .withColumn("blocks", blocks).withColumn("slots", F.least(wanted, F.col("blocks") * max_repeats))
                     .drop("weight"), "mix-sources")

    # Offsets within a source, in two steps so that no source is one group: within buckets, then over bucket totals.
    buckets = max(1, sizes.count() // 2_000)
    places = sources.select("place", F.col("source").alias("of"))
    placed = (sizes.join(places, sizes["source"].eqNullSafe(places["of"]))
              .select("doc_id", "text_key", "place", "size", F.pmod("text_key", F.lit(buckets)).alias("bucket")))
    inner = Window.partitionBy("bucket", "place").orderBy("text_key", "doc_id", "size")
    within = placed.withColumn("before", F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, -1)))
    totals = placed.groupBy("place", "bucket").agg(F.sum("size").alias("total"))
    starts = totals.select("place", "bucket", F.coalesce(F.sum("total").over(
        Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    offsets = (within.join(starts, ["place", "bucket"])
               .select("doc_id", "text_key", "place", "size", (F.col("base") + F.coalesce("before", F.lit(0))).alias("start")))
    return Mix(block_words, sources, stored(offsets, "mix-offsets"), _draw_slots(sources, shard_slots, seed))


def _draw_slots(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """Output slots: every shard draws its source counts from one multinomial, seeded by its number.

    A shard throws as many points as it has slots on a line on which each source
    takes up its planned slots, and counts the points by source. The drawn
    totals miss the planned ones by chance. A source's slots beyond its plan are
    handed, in order, to the sources that drew too few, so each source ends at
    its plan exactly.
    """
    spark = sources.sparkSession
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    shards = -(-total // shard_slots)

    def throw(batches):
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                n = min(shard_slots, total - shard * shard_slots)
                points = np.random.default_rng([seed, shard]).integers(0, total, n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, shard)), pa.array(points)], names=["shard", "point"])

    line = running_total(sources.select("place", "slots"), "slots", "start")
    draws = stored(located(spark.range(shards).mapInArrow(throw, "shard long, point long"), line, "start", "slots")
                   .groupBy("shard", "place").agg(F.count("*").alias("n")), "mix-draws")
    drawn = draws.groupBy("place").agg(F.sum("n").alias("drawn"))
    plan = (sources.select("place", "blocks", "slots").join(drawn, "place", "left").fillna(0, "drawn")
            .withColumn("surplus", F.greatest(F.col("drawn") - F.col("slots"), F.lit(0)))
            .withColumn("missing", F.greatest(F.col("slots") - F.col("drawn"), F.lit(0))))
    plan = stored(running_total(running_total(plan, "surplus", "surplus_start"), "missing", "missing_start"), "mix-plan")

    before = lambda key, order: Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(draws.withColumn("first", F.coalesce(F.sum("n").over(before("place", "shard")), F.lit(0)))
                    .withColumn("slot", F.coalesce(F.sum("n").over(before("shard", "place")), F.lit(0))), "mix-placed-draws")
    # The draws are few but make many slots, so tasks are counted by slots: those of 64 shards each, on average.
    dealt = placed.join(plan, "place").repartition(max(1, -(-shards // 64)), "shard")
    slots = dealt.withColumn("turn", F.explode(F.expr("sequence(0L, n - 1)"))).withColumns(
        {"slot": F.col("slot") + F.col("turn"), "order": F.col("first") + F.col("turn")})
    over = slots.where("order >= slots").select("shard", "slot", (F.col("surplus_start") + F.col("order") - F.col("slots")).alias("point"))
    moved = located(over, plan.select("place", "blocks", "drawn", "missing", "missing_start"), "missing_start", "missing").select(
        "shard", "slot", "place", "blocks", (F.col("drawn") + F.col("point") - F.col("missing_start")).alias("order"))

    def permute(batches):
        for batch in batches:
            shard, slot, place, size, order = (c.to_numpy() for c in batch.columns)
            length = np.minimum(shard_slots, total - shard * shard_slots)
            key = (place * 1_000_003 + order // size) * 8_191 + seed
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(permuted(slot, length, shard + seed)), pa.array(place),
                 pa.array(permuted(order % size, size, key))], names=["shard", "slot", "place", "block"])

    every = slots.where("order < slots").select("shard", "slot", "place", "blocks", "order").unionByName(moved)
    # Stored, so that later joins know its size: it is far larger than the table of draws that it comes from.
    return stored(every.mapInArrow(permute, "shard long, slot long, place long, block long"), "mix-slots")


def taken_words(mix: Mix) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of every document row; repeats count each time."""
    b = mix.block_words
    uses = mix.slots.groupBy("place", "block").agg(F.count("*").alias("uses"))
    pieces = (mix.sizes.where("size > 0")
              .select("place", "start", "size", F.explode(F.expr(f"sequence(start div {b}, (start + size - 1) div {b})")).alias("block"))
              .withColumn("n", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * b)
                          - F.greatest("start", F.col("block") * b)))
    taken = (pieces.join(uses, ["place", "block"]).groupBy("place", "start")
             .agg(F.sum(F.col("n") * F.col("uses")).alias("taken")))
    sources = mix.sources.select("place", "source", "source_size", "target")
    filled = mix.sizes.withColumn("key", F.when(F.col("size") > 0, F.col("start")))  # rows without words match nothing
    return (filled.join(taken.withColumnRenamed("start", "key"), ["place", "key"], "left").join(sources, "place")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_text(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mix itself: (shard, slot, part, doc_id, source, text), one row per document piece in an output block.

    Within a slot, pieces follow by ``part``. A piece keeps its document's text
    as it stands, from its first word up to the next piece.
    """
    b = mix.block_words
    texts = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    # Rows that agree in id and text have offsets of their own but equal pieces, so each offset reads any one of them.
    numbered = texts.dropDuplicates(["text_key", "doc_id", "source"])
    places = mix.sources.select("place", F.col("source").alias("mixed_from"))
    offsets = mix.sizes.where("size > 0").join(places, "place").drop("size")
    rows = offsets.join(numbered, offsets["doc_id"].eqNullSafe(numbered["doc_id"])
                        & (offsets["text_key"] == numbered["text_key"])
                        & offsets["mixed_from"].eqNullSafe(numbered["source"])).select(
        offsets["place"], offsets["start"], offsets["doc_id"], numbered["source"], numbered["text"].cast("binary").alias("text"))

    def cut(batches):
        for batch in batches:
            for place, start, doc_id, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                at = [m.start() for m in WORD.finditer(text)]
                edges = [0, *range(b - start % b, len(at), b), len(at)]
                from_byte = [0, *(at[e] for e in edges[1:-1]), len(text)]
                n = len(edges) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place] * n, pa.int64()), pa.array([(start + e) // b for e in edges[:-1]], pa.int64()),
                     pa.array([(start + e) % b for e in edges[:-1]], pa.int32()), pa.array([doc_id] * n, pa.int64()),
                     pa.array([source] * n, pa.string()),
                     pa.array([text[i:j].decode() for i, j in zip(from_byte, from_byte[1:])], pa.string())],
                    names=["place", "block", "part", "doc_id", "source", "text"])

    pieces = rows.mapInArrow(cut, "place long, block long, part int, doc_id long, source string, text string")
    return (mix.slots.join(pieces, ["place", "block"])
            .select("shard", "slot", "part", "doc_id", "source", "text"))
