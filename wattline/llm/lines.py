"""Removal of lines that many documents share, such as menus, footers and legal notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.batches import map_columns, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at both ends and with A-Z in lower case; other letters stay."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _long_lines(docs: DataFrame, text: str, min_chars: int) -> DataFrame:
    """(doc_id, text_hash, position, key_a, key_b) of every line with a key of at least ``min_chars`` characters.

    The 128 bits of the two hashes stand for the key, so that no text is shuffled to count lines.
    """
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n", -1)).alias("position", "line"))
    keys = lines.select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "doc_id", "text_hash", "position", F.xxhash64("key").alias("key_a"),
        F.xxhash64(F.lit("second"), "key").alias("key_b"))


def drop_shared_lines(docs: DataFrame, text: str = "text", min_documents: int = 3, min_chars: int = 20,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every document with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line whose key (see :func:`line_key`) has at least ``min_chars``
    characters and stands in at least ``min_documents`` documents is dropped
    everywhere but in the document with the largest id. A NULL or empty text is
    one empty line. Rows that repeat an id count as one document; so do all rows
    without an id, which never keep a shared line.
    """
    lines = _long_lines(docs, text, min_chars)
    holders = lines.groupBy("key_a", "key_b", "doc_id").agg(F.lit(1).alias("one"))
    # Stored, so that the join below has plain inputs and a line of very many documents can be split.
    shared = stored(holders.groupBy("key_a", "key_b").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
                    .where(F.col("documents") >= min_documents).drop("documents"), "shared-lines")
    # A document is matched by id and text: rows that repeat an id may differ in text.
    dropped = (lines.join(shared, ["key_a", "key_b"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash"))
               .agg(F.collect_set("position").alias("_dropped")))
    marked = docs.select(*dict.fromkeys([*keep, "doc_id"]), F.col(text).alias("_text")).join(
        dropped, F.col("doc_id").eqNullSafe(F.col("_of")) & (F.xxhash64("_text") == F.col("_hash")), "left")

    def reassemble(texts: list, positions: list) -> tuple:
        split = [(t or "").split("\n") for t in texts]
        gone = [set(p or ()) for p in positions]
        return (["\n".join(line for i, line in enumerate(lines) if i not in drop) for lines, drop in zip(split, gone)],
                [len(lines) for lines in split], [len(drop) for drop in gone])

    return map_columns(marked, ["_text", "_dropped"], {"kept_text": "string", "n_lines": "long", "n_dropped": "long"},
                       reassemble, keep)
