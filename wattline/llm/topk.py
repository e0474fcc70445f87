"""Exact top-k search by integer inner product over an impact-ordered index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vec): floor(scale * x) of every component. Rows whose vector is NULL, holds a NULL or a
    non-finite component, or that have no id, take no part."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("vec")))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which add nothing to a product."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.values.to_numpy()[lists.offsets[0].as_py():]
    out = np.zeros((len(lengths), max(lengths.max(initial=0), 1)), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values[:lengths.sum()]
    return out


class ImpactIndex:
    """Posting segments of one shard: for each dimension, the vectors grouped by quantised component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, levels: int = 32):
        self.ids, self.vectors = ids, vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = np.maximum((high - low) // levels + 1, 1)
        level = (vectors - low) // width
        self.order = np.argsort(level, axis=0, kind="stable").T.copy()
        starts = np.stack([np.searchsorted(np.sort(level[:, d]), np.arange(levels + 1)) for d in range(vectors.shape[1])])
        dim, step = np.nonzero(starts[:, 1:] > starts[:, :-1])
        self.dim, self.begin, self.end = dim, starts[dim, step], starts[dim, step + 1]
        self.low = low[dim] + step * width[dim]
        self.high = np.minimum(self.low + width[dim] - 1, high[dim])
        self.bounds = low, high

    def search(self, query: np.ndarray, own: int, k: int, check_every: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best vectors but those with id ``own``; equal scores by smaller id.

        Segments are processed by descending impact: how much more than the
        dimension's least possible product they add. Every vector has a proven
        lower bound (what it got) and upper bound (that plus what the open
        segments and the quantisation can still add). Processing stops when the
        upper bounds rule out all but a few vectors, or with the last segment;
        all that are not ruled out are scored exactly.
        """
        q, (low, high) = query[self.dim], self.bounds
        least = np.minimum(query * low, query * high)
        under = np.minimum(q * self.low, q * self.high) - least[self.dim]
        over = np.maximum(q * self.low, q * self.high) - least[self.dim]
        steps = np.argsort(-over, kind="stable")
        width = np.zeros(len(query), dtype=np.int64)
        np.maximum.at(width, self.dim, over - under)
        gained = np.full(len(self.ids), 0, dtype=np.int64)
        gained[self.ids == own] = np.iinfo(np.int64).min // 4
        others = int((gained == 0).sum())
        k = min(k, others)
        if not k:
            return self.ids[:0], gained[:0]
        # What a dimension can still add at step s: its next open segment's impact, or the width once all are done.
        possible = np.flatnonzero(gained == 0)
        for start in range(0, len(steps), check_every):
            for s in steps[start:start + check_every]:
                if under[s]:
                    gained[self.order[self.dim[s], self.begin[s]:self.end[s]]] += under[s]
            rest = steps[start + check_every:]
            still = width.copy()
            np.maximum.at(still, self.dim[rest], over[rest])
            bar = np.partition(gained, -k)[-k]
            possible = np.flatnonzero(gained + still.sum() >= bar)
            if len(possible) <= max(4 * k, len(self.ids) // 32):
                break
        exact = self.vectors[possible] @ query
        exact, ids = exact[self.ids[possible] != own], self.ids[possible][self.ids[possible] != own]
        best = np.lexsort((ids, -exact))[:k]
        return ids[best], exact[best]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 16_384,
                query_rows: int = 8_192) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k highest integer inner products.

    Both inputs come from :func:`quantise`. A query's own row is no candidate;
    fewer candidates than k are all returned; equal scores go by smaller id.
    The vectors are dealt into shards and the queries into blocks of bounded
    size; each task indexes one shard and answers one block, and the few best
    of each shard are merged. Products must fit into 64 bits: larger components
    raise an error instead of wrapping around.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                          spread(blocks).alias("block"), "vec_id", "vec")
    right = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                           spread(shards).alias("shard"), F.col("vec_id").alias("query_id"), F.col("vec").alias("query"))

    def answer(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.int64),) * 3]
        if shard.num_rows and asked.num_rows:
            rows, wanted = _matrix(shard["vec"]), _matrix(asked["query"])
            dims = max(rows.shape[1], wanted.shape[1])
            rows, wanted = (np.pad(m, ((0, 0), (0, dims - m.shape[1]))) for m in (rows, wanted))
            if float(np.abs(rows).max()) * float(np.abs(wanted).max()) * dims > 2.0 ** 60:
                raise ValueError("inner products may exceed 64 bits; use a smaller scale")
            index = ImpactIndex(shard["vec_id"].to_numpy(), rows)
            for own, query in zip(asked["query_id"].to_numpy(), wanted):
                ids, scores = index.search(query, own, k)
                found.append((np.full(len(ids), own), ids, scores))
        return pa.table([pa.array(np.concatenate(c), type=pa.int64()) for c in zip(*found)],
                        names=["query_id", "vec_id", "score"])

    best = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInArrow(answer, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
