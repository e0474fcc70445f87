"""Upserts and change capture on plain DataFrames.

Each merge is a pure (target, source) -> DataFrame function; ``wattline.plans``
stores the result partition by partition. Row structs keep the join narrow:
one full outer join on the key, then a per-row choice of side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_struct(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.select(*keys, F.struct(*[F.col(c) for c in df.columns]).alias(name))


def _matched(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of the two row structs on the key (NULL keys never match)."""
    t = _as_struct(target, keys, "_t")
    s = _as_struct(source, keys, "_s")
    cond = [t[k] == s[k] for k in keys]
    return t.join(s, cond, "full_outer").select("_t", "_s")


def _source_wins(version: str) -> Column:
    """Strictly-newer rule: a matched source row wins only when its version is
    greater than the target's; an equal, older or NULL version keeps the target."""
    return F.col("_t").isNull() | (F.col("_s").isNotNull()
                                   & F.coalesce(F.col(f"_s.{version}") > F.col(f"_t.{version}"), F.lit(False)))


def upsert_newer(target: DataFrame, source: DataFrame, keys: list[str], version: str = "ingested_at") -> DataFrame:
    """Insert new keys, replace a matched row only when the source is strictly
    newer, delete nothing. ``source`` must hold at most one row per key."""
    cols = target.columns
    chosen = F.when(_source_wins(version), F.col("_s")).otherwise(F.col("_t"))
    return _matched(target, source.select(*cols), keys).select(chosen.alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols])


def change_feed(target: DataFrame, source: DataFrame, keys: list[str], version: str = "ingested_at") -> DataFrame:
    """The row-level effects of ``upsert_newer``: ``insert`` with the source row
    for a new key, ``update_preimage`` (target row) and ``update_postimage``
    (source row) for a replaced key. Unchanged keys produce nothing."""
    cols = target.columns
    j = _matched(target, source.select(*cols), keys)
    inserted = F.col("_t").isNull()
    updated = F.col("_t").isNotNull() & F.col("_s").isNotNull() & _source_wins(version)
    effects = F.when(inserted, F.array(F.struct(F.lit("insert").alias("change_type"), F.col("_s").alias("row")))) \
        .when(updated, F.array(F.struct(F.lit("update_preimage").alias("change_type"), F.col("_t").alias("row")),
                               F.struct(F.lit("update_postimage").alias("change_type"), F.col("_s").alias("row"))))
    return (j.filter(inserted | updated)
             .select(F.explode(effects).alias("e"))
             .select("e.change_type", *[F.col(f"e.row.{c}").alias(c) for c in cols]))


def replace_groups(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Always take the source row for a matched key, insert new keys, keep the rest."""
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source.select(*target.columns))


def kpi_upsert(target_kpis: DataFrame, batch_kpis: DataFrame) -> DataFrame:
    """Upsert daily KPI rows on (date_key, region): a matched group takes the batch row."""
    return replace_groups(target_kpis, batch_kpis, ["date_key", "region"])
