"""Hard negatives for contrastive training: per anchor and positive, the most
similar rows of another label whose score stays within a share of the positive's.

Rows are stored as blocks in the order of a Hilbert curve, so that a block holds
neighbours, with the least and greatest component of every dimension (its zone).
Interval arithmetic on zones bounds every score an anchor can have in a block.
Only blocks whose bounds meet one of the anchor's score windows are read for it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wattline.llm.batches import stored

NO_LIMIT = 1 << 62
BLOCK_ROWS = 2_048
SHARD_ROWS = 65_536
TILE_ANCHORS = 4_096
PAGE_ZONES = 4_096
BLOCK_TYPE = ("shard int, block long, ids array<long>, labels array<long>, asks array<boolean>, vectors binary, "
              "low array<long>, high array<long>, low_label long, high_label long")
ANCHOR_TYPE = "shard int, anchor_id long, label long, vector binary, lows array<long>, highs array<long>"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vec): floor(scale * x) of every component.

    Rows without an id, label or vector, or with a NULL or non-finite component, take no part.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad
                            ).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                     F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vec"))


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of every grid cell (a row of non-negative integers below 2 ** bits) on the Hilbert curve.

    Returned as rows of bytes, to be compared from the left.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:
            inside = (axis >> level & 1).astype(bool)
            swapped = np.where(inside, 0, (axes[0] ^ axis) & lower)
            axis ^= swapped
            axes[0] ^= np.where(inside, lower, swapped)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for level in range(1, bits):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    return np.packbits(np.concatenate([(axes >> level & 1).astype(np.uint8) for level in range(bits - 1, -1, -1)]).T, axis=1)


def _rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` entries, as a matrix."""
    return np.array(pa.chunked_array(column).combine_chunks().flatten()).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1]).cast(pa.list_(pa.int64()))


def store_blocks(vectors: DataFrame, anchors: str, dims: int, largest: int) -> DataFrame:
    """The rows of ``vectors`` in blocks along the curve, each block one Parquet row; ``asks`` marks the anchors."""
    bits = 3
    kind = np.int16 if largest < 1 << 15 else np.int64

    def place(batches):
        for batch in batches:
            cells = ((_rows(batch["vec"], dims) + largest) / (2 * largest + 1) * (1 << bits)).astype(np.int64)
            keys = pa.array([key.tobytes() for key in curve_positions(cells, bits)], type=pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], names=[*batch.schema.names, "curve"])

    def pack(batches):
        count = 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part, shard = batch.slice(start, BLOCK_ROWS), batch["shard"][0].as_py()
                rows, labels = _rows(part["vec"], dims), part["label"].to_numpy()
                block = {"shard": shard, "block": (shard << 32) + count, "ids": part["vec_id"].to_pylist(),
                         "labels": labels, "asks": part["asks"].to_pylist(), "vectors": rows.astype(kind).tobytes(),
                         "low": rows.min(axis=0), "high": rows.max(axis=0), "low_label": labels.min(),
                         "high_label": labels.max()}
                count += 1
                yield pa.RecordBatch.from_pylist([block], schema=BLOCK_SCHEMA)

    full = vectors.select("vec_id", "label", F.expr(f"coalesce({anchors}, false)").alias("asks"),
                          F.concat("vec", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vec"))).alias("vec"))
    placed = stored(full.mapInArrow(place, "vec_id long, label long, asks boolean, vec array<long>, curve binary"), "curve")
    shards = -(-placed.count() // SHARD_ROWS) or 1
    # The id splits rows that share one place on the curve, such as copies.
    ordered = placed.repartitionByRange(shards, "curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    return stored(ordered.select(F.spark_partition_id().alias("shard"), "vec_id", "label", "asks", "vec")
                  .mapInArrow(pack, BLOCK_TYPE), "blocks")


BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
    ("asks", pa.list_(pa.bool_())), ("vectors", pa.binary()), ("low", pa.list_(pa.int64())),
    ("high", pa.list_(pa.int64())), ("low_label", pa.int64()), ("high_label", pa.int64())])


class Scores:
    """Vectors of one kind of table: how they are packed, and products that are exact."""

    def __init__(self, dims: int, largest: int):
        bound = dims * largest * largest
        if bound >= NO_LIMIT:
            raise ValueError("inner products may exceed 64 bits; use a smaller scale")
        self.dims, self.packed = dims, np.int16 if largest < 1 << 15 else np.int64
        self.exact = np.float64 if bound < 1 << 53 else np.int64

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(packed), self.packed).reshape(-1, self.dims).astype(self.exact)


def first_anchors(blocks: DataFrame, scores: Scores, k: int) -> DataFrame:
    """The anchors with one score window each: at least the k-th best of their label within their own block."""
    def seed(batches):
        for batch in batches:
            for block in batch.to_pylist():
                asks = np.flatnonzero(block["asks"])
                rows = scores.unpack([block["vectors"]])
                ids, labels = np.array(block["ids"]), np.array(block["labels"])
                lows = []
                for i in asks:
                    peers = rows[(labels == labels[i]) & (ids != ids[i])]
                    lows.append([int(np.partition(peers @ rows[i], -k)[-k]) if len(peers) >= k else -NO_LIMIT])
                width = len(block["vectors"]) // len(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"]] * len(asks), pa.int32()), pa.array(ids[asks]), pa.array(labels[asks]),
                     pa.array([block["vectors"][i * width:(i + 1) * width] for i in asks], pa.binary()),
                     pa.array(lows, pa.list_(pa.int64())), pa.array([[NO_LIMIT]] * len(asks), pa.list_(pa.int64()))],
                    names=["shard", "anchor_id", "label", "vector", "lows", "highs"])

    found = blocks.select("shard", "ids", "labels", "asks", "vectors").mapInArrow(seed, ANCHOR_TYPE)
    row = F.min(F.struct("label", "vector", "shard", "lows", "highs")).alias("row")
    return found.groupBy("anchor_id").agg(row).select("anchor_id", "row.*")


def blocks_to_read(anchors: DataFrame, blocks: DataFrame, scores: Scores, tiles: int, same_label: bool) -> DataFrame:
    """(tile, block) of all blocks in which some anchor of the tile may find a row for one of its windows."""
    pages = -(-blocks.count() // PAGE_ZONES) or 1

    def choose(wanted: pa.Table, zones: pa.Table) -> pa.Table:
        chosen = np.zeros(zones.num_rows, dtype=bool)
        if wanted.num_rows and zones.num_rows:
            low, high = (_rows(zones[c], scores.dims).astype(scores.exact).T for c in ("low", "high"))
            low_label, high_label = zones["low_label"].to_numpy(), zones["high_label"].to_numpy()
            for start in range(0, wanted.num_rows, 512):
                part = wanted.slice(start, 512)
                vectors, label = scores.unpack(part["vector"].to_pylist()), part["label"].to_numpy()[:, None]
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                most, least = up @ high + down @ low, up @ low + down @ high
                fits = (low_label <= label) & (label <= high_label) if same_label else (
                    (low_label != label) | (high_label != label))
                windows = zip(*(np.array(part[c].to_pylist()).T for c in ("lows", "highs")))
                meets = [(most >= a[:, None]) & (least <= b[:, None]) & (a <= b)[:, None] for a, b in windows]
                chosen |= (fits & np.any(meets, axis=0)).any(axis=0)
        return pa.table({"tile": pa.array(np.full(chosen.sum(), wanted["tile"][0].as_py() if chosen.any() else 0), pa.int64()),
                         "block": zones["block"].filter(pa.array(chosen))})

    spread = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    zones = blocks.select(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page"), spread(tiles).alias("tile"),
                          "block", "low", "high", "low_label", "high_label")
    asked = anchors.select("tile", spread(pages).alias("page"), "label", "vector", "lows", "highs")
    return stored(asked.groupBy("tile", "page").cogroup(zones.groupBy("tile", "page"))
                  .applyInArrow(choose, "tile long, block long"), "blocks-to-read")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, scores: Scores, tiles: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the k best rows in every score window of every anchor.

    ``same_label`` says whether they must share the anchor's label or differ
    from it. Rows with the anchor's own id don't count; equal scores go by smaller id.
    """
    def read(wanted: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if wanted.num_rows and block.num_rows:
            ids, labels = (np.array(block[c][0].as_py()) for c in ("ids", "labels"))
            rows = scores.unpack([block["vectors"][0].as_py()]).T
            for start in range(0, wanted.num_rows, 512):
                part = wanted.slice(start, 512)
                own, label = part["anchor_id"].to_numpy(), part["label"].to_numpy()
                lows, highs = (np.array(part[c].to_pylist()) for c in ("lows", "highs"))
                product = scores.unpack(part["vector"].to_pylist()) @ rows
                fits = ((labels == label[:, None]) == same_label) & (ids != own[:, None])
                anchor, row = np.nonzero(fits & (product >= lows.min(axis=1)[:, None]))
                score = product[anchor, row].astype(np.int64)
                order = np.lexsort((ids[row], -score, anchor))
                anchor, row, score = anchor[order], row[order], score[order]
                for w in range(lows.shape[1]):
                    inside = (lows[anchor, w] <= score) & (score <= highs[anchor, w])
                    a, r, s = anchor[inside], row[inside], score[inside]
                    first = np.arange(len(a)) - np.searchsorted(a, a) < k
                    found.append((own[a[first]], np.full(first.sum(), w), ids[r[first]], s[first]))
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)],
                        names=["anchor_id", "window", "vec_id", "score"])

    needed = blocks_to_read(anchors, blocks, scores, tiles, same_label)
    asked = needed.toDF("tile", "block").join(anchors.drop("shard"), "tile")
    read_blocks = needed.join(blocks.select("block", "ids", "labels", "vectors"), "block")
    best = asked.toDF(*asked.columns).groupBy("tile", "block").cogroup(read_blocks.groupBy("tile", "block")).applyInArrow(
        read, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), scores being integer inner products.

    ``vectors`` comes from :func:`quantise`; ``anchors`` is a SQL condition on
    its ``vec_id`` and ``label``. An anchor's positives are its best rows of the
    same label; for each, the best rows of other labels are returned whose score
    is ``least_percent`` to ``most_percent`` of the positive's. Equal scores go
    by smaller id. Fewer rows than asked for are all returned, so an anchor
    without any gives none. Shorter vectors are filled up with zeros. Of rows
    that repeat an anchor's id, one asks; other repeated rows count one by one.
    """
    size = vectors.agg(F.max(F.size("vec")), F.max(F.array_max(F.transform("vec", F.abs)))).first()
    dims, largest = max(size[0] or 0, 1), max(size[1] or 0, 1)
    scores = Scores(dims, largest)
    blocks = store_blocks(vectors, anchors, dims, largest)
    found = stored(first_anchors(blocks, scores, positives), "anchors")
    count, last = found.agg(F.count("*"), F.max("shard")).first()
    tiles = -(-count // TILE_ANCHORS) or 1
    tiled = found.withColumn("tile", F.expr(f"cast(shard * {tiles}L div {(last or 0) + 1} AS long)"))

    best = stored(best_in_windows(tiled, blocks, scores, tiles, positives, True), "positives")
    window = F.struct("rank", F.expr(f"(score * {least_percent} + 99) div 100").alias("low"),
                      F.expr(f"score * {most_percent} div 100").alias("high"))
    # A negative score has no window: half of it is more than all of it.
    windows = best.where("score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(window)).alias("w"))
    filled = lambda name, other: F.expr(f"concat(w.{name}, array_repeat({other}L, {positives} - size(w)))").alias(name + "s")
    asked = tiled.drop("lows", "highs").join(
        windows.select("anchor_id", filled("low", 1), filled("high", 0)), "anchor_id")
    worst = best_in_windows(asked, blocks, scores, tiles, negatives, False)
    return (best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
            .join(worst, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
