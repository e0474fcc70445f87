"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked
when few bits differ, found with vantage-point trees over Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from wattline.llm.batches import map_columns, stored
from wattline.llm.components import connected_components

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text, as an unsigned number.

    A-Z are lower-cased, words are split at ASCII white space, and every run of
    ``shingle_words`` words votes with its XXH64 hash, repeats included. A bit
    is set when more than half of the votes have it. A shorter text votes once
    with all its words; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words
                else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


@dataclass
class VantageTree:
    """Binary vantage-point tree over 32-bit codes, kept as arrays.

    Codes within ``radius[node]`` bits of ``vantage[node]`` go to ``inner``,
    others to ``outer``; children below 0 are leaves (leaf ``-1 - child``).
    ``parts[leaf]`` is over 1 where codes lie so close together that no
    vantage point divides them, so the leaf is dealt out in that many parts.
    """

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    parts: np.ndarray

    def route(self, codes: np.ndarray, reach: int, at_home: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, home) of each code's own leaf and of the leaves it visits.

        Where the codes are those of one leaf of a larger tree, ``at_home`` tells
        which of them only visit it.

        By the triangle inequality, a code within ``reach`` bits can lie on the
        other side of a boundary only if the distance to the vantage point is
        within ``reach`` of the radius. Every pair that close meets in the home
        leaf of one of the two, so codes at home visit outwards only.
        """
        row, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        home = np.ones(len(codes), bool) if at_home is None else at_home
        if not len(self.vantage):
            return row, node, home
        done = []
        while len(row):
            gap = np.bitwise_count(codes[row] ^ self.vantage[node]).astype(np.int64) - self.radius[node]
            inside = gap <= 0
            across = np.where(inside, gap + reach > 0, ~home & (gap - reach <= 0))
            near, far = np.where(inside, self.inner[node], self.outer[node]), np.where(inside, self.outer[node], self.inner[node])
            row, node, home = (np.append(row, row[across]), np.append(near, far[across]),
                               np.append(home, np.zeros(across.sum(), bool)))
            leaf = node < 0
            done.append((row[leaf], -1 - node[leaf], home[leaf]))
            row, node, home = row[~leaf], node[~leaf], home[~leaf]
        return tuple(np.concatenate(x) for x in zip(*done))


def build_tree(sample: np.ndarray, leaf_size: int, seed: int = 7) -> VantageTree:
    """Tree whose leaves hold about ``leaf_size`` codes of the sample each."""
    rng = np.random.default_rng(seed)
    vantage, radius, inner, outer, parts = [], [], [], [], []

    def grow(codes: np.ndarray) -> int:
        if len(codes) > leaf_size:
            best = None
            for v in rng.choice(codes, 8):
                gaps = np.bitwise_count(codes ^ v)
                for r in {int(np.median(gaps)), int(np.median(gaps)) - 1} - {-1}:
                    within = int((gaps <= r).sum())
                    border = int(((gaps == r) | (gaps == r + 1)).sum())
                    worth = min(within, len(codes) - within) - border / 4
                    if 0 < within < len(codes) and (best is None or worth > best[0]):
                        best = worth, v, r, gaps <= r
            if best and min(best[3].sum(), (~best[3]).sum()) * 8 >= len(codes):
                node = len(vantage)
                vantage.append(best[1])
                radius.append(best[2])
                inner.append(0)
                outer.append(0)
                inner[node], outer[node] = grow(codes[best[3]]), grow(codes[~best[3]])
                return node
        parts.append(max(1, round(len(codes) / max(2 * leaf_size, 1))))
        return -len(parts)

    grow(np.asarray(sample, dtype=np.uint32))
    return VantageTree(np.array(vantage, np.uint32), np.array(radius, np.int64), np.array(inner, np.int64),
                       np.array(outer, np.int64), np.array(parts, np.int64))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the nodes linked by pairs (a, b), and all that already share their labels, one label: the smallest."""
    while True:
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def leaf_links(prints: np.ndarray, home: np.ndarray, max_bits: int, block: int = 1024) -> np.ndarray:
    """For each fingerprint of a leaf, the position of its group's first member under exact distances.

    Home members are compared with every member in blocks. Only the groups are
    kept, never the list of pairs, so a dense group costs no memory.
    """
    labels, at_home = np.arange(len(prints)), np.flatnonzero(home)
    for i in range(0, len(at_home), block):
        rows = at_home[i:i + block]
        for j in range(0, len(prints), block):
            a, b = np.nonzero(np.bitwise_count(prints[rows, None] ^ prints[None, j:j + block]) <= max_bits)
            join_labels(labels, rows[a], b + j)
    return labels


def divided_leaf(codes: np.ndarray, home: np.ndarray, reach: int, leaf_rows: int,
                 sample_rows: int = 16_384) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Divide a leaf that holds many more than ``leaf_rows`` codes at home by a tree of its own.

    Yields (rows, home) for each part. The tree over all codes comes from a
    bounded sample, so its leaves grow with the table; with this second tree the
    comparisons of each code grow with the depth of the trees, not with the table.
    """
    own = codes[home]
    sample = own[::-(-len(own) // sample_rows) or 1]
    tree = build_tree(sample, max(4, round(2 * leaf_rows * len(sample) / max(len(own), 1))))
    row, leaf, at_home = tree.route(codes, reach, home)
    order = np.argsort(leaf, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
        yield row[part], at_home[part]


def link_fingerprints(prints: DataFrame, max_bits: int = 3, leaf_rows: int = 512, sample_rows: int = 16_384) -> DataFrame:
    """Links (a, b) between the ``node`` ids of distinct ``fp`` values at most ``max_bits`` bits apart.

    Two fingerprints that close agree in one 32-bit half up to ``max_bits // 2``
    bits. So each half has its own vantage-point tree with that small reach,
    grown from a bounded sample, and leaves share few border codes. Large leaves
    are divided again where they are compared. Pairs are
    confirmed on all 64 bits. The links join the same groups as all pairs do;
    not every pair is listed.
    """
    count = prints.count()
    sample = (prints.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(sample_rows).toPandas()["fp"]
              .to_numpy(dtype=np.int64).view(np.uint64))
    leaf_size = max(4, round(leaf_rows * len(sample) / max(count, 1)))
    halves = lambda p: ((p & np.uint64(0xFFFFFFFF)).astype(np.uint32), (p >> np.uint64(32)).astype(np.uint32))
    trees = [build_tree(h, leaf_size) for h in halves(sample)]
    reach = max_bits // 2

    def deal(batches):
        for batch in batches:
            node, fp = batch.column("node").to_numpy(), batch.column("fp").to_numpy()
            for which, (tree, codes) in enumerate(zip(trees, halves(fp.view(np.uint64)))):
                row, leaf, home = tree.route(codes, reach)
                parts = tree.parts[leaf]
                own = (fp[row] * np.int64(-7046029254386353131) >> np.int64(33)) % parts
                each = np.repeat(np.arange(len(row)), parts)
                part = np.arange(len(each)) - np.repeat(np.cumsum(parts) - parts, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((leaf[each] * 2 + which).astype(np.int32)), pa.array(part.astype(np.int32)),
                     pa.array(node[row[each]]), pa.array(fp[row[each]]), pa.array(home[each] & (own[each] == part))],
                    names=["leaf", "part", "node", "fp", "home"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        node, fp = rows["node"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
        a, b = [], []
        for part, home in divided_leaf(halves(fp)[rows["leaf"].iat[0] % 2], rows["home"].to_numpy(), reach, leaf_rows):
            first = leaf_links(fp[part], home, max_bits)
            linked = first != np.arange(len(first))
            a.append(node[part[linked]])
            b.append(node[part[first[linked]]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    dealt = prints.select("node", "fp").mapInArrow(deal, "leaf int, part int, node long, fp long, home boolean")
    return dealt.groupBy("leaf", "part").applyInPandas(link, "a long, b long").where("a <> b")


def _fingerprints(docs: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """``keep`` columns and the fingerprint ``fp`` of every row, stored."""
    texts = docs.select(*keep, F.col("text").cast("binary").alias("text"))
    return stored(map_columns(
        texts, ["text"], {"fp": "long"},
        lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)],
        keep=keep), "simhash-prints")


def _components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (fp, node, ...) with the ``component`` of each fingerprint: the smallest node reachable."""
    groups = connected_components(link_fingerprints(distinct, max_bits))
    return distinct.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links. Rows with a
    NULL doc_id link like others but never name a component; a component of
    only such rows has a NULL id. Ids must be below 2^62.
    """
    prints = _fingerprints(docs, shingle_words, ["doc_id"])
    nameless = (F.lit(1 << 62) + F.pmod(F.xxhash64("fp"), F.lit(1 << 62))).alias("nameless")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
                      .select("fp", F.coalesce("first", nameless).alias("node")), "simhash-distinct")
    return prints.join(_components(distinct, max_bits).select("fp", "component"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component") < (1 << 62), F.col("component")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest doc_id, with all its columns.

    Among rows with the same doc_id, a hash of the whole row decides, so that
    reruns agree. Rows without a doc_id stay only where their group has no
    other. Different texts with one doc_id are different documents.
    """
    row = "row_hash"
    while row in docs.columns:
        row += "_"
    keyed = docs.withColumn(row, F.xxhash64(*docs.columns))
    prints = _fingerprints(keyed, shingle_words, ["doc_id", row])
    best = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col(row).alias("row"))
    # Nodes are the fingerprints themselves: an id may stand for several texts.
    distinct = stored(prints.groupBy("fp").agg(F.min(best).alias("best")).withColumn("node", F.col("fp")), "simhash-distinct")
    kept = (_components(distinct, max_bits).groupBy("component").agg(F.min("best").alias("best"))
            .select(F.col("best.doc_id").alias("kept_id"), F.col("best.row").alias("kept_row")))
    same = (keyed[row] == kept["kept_row"]) & keyed["doc_id"].eqNullSafe(kept["kept_id"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", row]).drop(row)
