"""Curation: normalise raw readings, classify them by the quality rules,
split off the quarantine and keep one reading per business key (silver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.parsing import parse_kwh, parse_reading_time, trim_spaces
from wattline.schemas import READING_KEYS

VALID = "VALID"
REJECTED = "REJECTED"

# Quality rules in priority order: (reason code, condition on a standardized row).
# A row's dq_reason is the code of the first rule that holds.
RULE_CODES = ["MISSING_METER_ID", "INVALID_TIMESTAMP", "MISSING_REGION", "MISSING_ENERGY", "NEGATIVE_ENERGY"]


def rule_conditions() -> list[tuple[str, Column]]:
    """The five quality rules as (code, predicate) pairs, in priority order.

    Only NULLs and negatives fail: an empty meter id, zero, NaN and +Infinity
    pass (NaN is not below zero in Spark's ordering); -Infinity is negative.
    """
    return [
        ("MISSING_METER_ID", F.col("meter_id").isNull()),
        ("INVALID_TIMESTAMP", F.col("reading_timestamp").isNull()),
        ("MISSING_REGION", F.col("region").isNull()),
        ("MISSING_ENERGY", F.col("energy_kwh").isNull()),
        ("NEGATIVE_ENERGY", F.col("energy_kwh") < F.lit(0.0)),
    ]


def standardize(df: DataFrame) -> DataFrame:
    """Trim and upper-case meter ids, trim and lower-case regions, parse time and kWh.

    Accepts text or already typed time and kWh columns; other columns pass
    through unchanged. Never fails on bad text: it becomes NULL.

    The values are generated as one struct per row. Spark moves filters below a
    plain projection and would then parse each text again, several times, for
    every condition on the result.
    """
    types = dict(df.dtypes)
    ts = F.col("reading_timestamp")
    if types.get("reading_timestamp") == "string":
        ts = parse_reading_time(ts)
    elif types.get("reading_timestamp") not in ("timestamp",):
        ts = ts.try_cast("timestamp")
    kwh = F.col("energy_kwh")
    if types.get("energy_kwh") == "string":
        kwh = parse_kwh(kwh)
    elif types.get("energy_kwh") != "double":
        kwh = kwh.try_cast("double")
    parsed = {
        "meter_id": F.upper(trim_spaces("meter_id")),
        "reading_timestamp": ts,
        "region": F.lower(trim_spaces("region")),
        "energy_kwh": kwh,
    }
    values = F.struct(*[value.alias(name) for name, value in parsed.items()])
    return df.select(*[c for c in df.columns if c not in parsed], F.inline(F.array(values))).select(*df.columns)


def classify_rows(df: DataFrame) -> DataFrame:
    """Add dq_status (VALID / REJECTED) and dq_reason (first failing rule or NULL)."""
    reason = F.lit(None).cast("string")
    for code, cond in reversed(rule_conditions()):
        reason = F.when(cond, F.lit(code)).otherwise(reason)
    return (df.withColumn("dq_reason", reason)
              .withColumn("dq_status", F.when(F.col("dq_reason").isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED)))
              .select(*[c for c in df.columns if c not in ("dq_status", "dq_reason")], "dq_status", "dq_reason"))


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("dq_status") == VALID)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The quarantine set: every REJECTED row, repeats kept, columns unchanged."""
    return classified.filter(F.col("dq_status") == REJECTED)


def latest_first_order() -> list[Column]:
    """Version order of competing rows for one key: newest ingestion first, then a
    fixed tie-break so the winner never depends on partitioning or input order.
    NULLs sort last; Spark orders NaN above every number."""
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("energy_kwh").desc_nulls_last(),
        F.col("region").desc_nulls_last(),
        F.col("source_system").desc_nulls_last(),
    ]


def keep_latest(classified: DataFrame, keys: list[str] | None = None, only_valid: bool = True) -> DataFrame:
    """Silver: one VALID row per (meter_id, reading_timestamp), the latest ingestion.

    Filtering comes first, so a newer rejected row never hides an older valid
    one. ``row_number() == 1`` lets Spark insert a partial group limit before
    the shuffle, so a key with millions of copies is cut to one row per map
    task before it moves. The sort compares the last key first: reading times
    differ in the bytes that Spark compares without reading the row, meter ids
    mostly share them.
    """
    keys = keys or READING_KEYS
    rows = valid_rows(classified) if only_valid else classified
    w = Window.partitionBy(*reversed(keys)).orderBy(*latest_first_order())
    return (rows.withColumn("_version_rank", F.row_number().over(w))
                .filter(F.col("_version_rank") == 1)
                .drop("_version_rank"))


def rule_violation_counts(classified: DataFrame) -> DataFrame:
    """Per rule: rows breaking it regardless of other rules, rows for which it is
    the first failing rule, and the violation share of all rows. One pass."""
    rules = rule_conditions()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (code, cond) in enumerate(rules):
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}"))
        aggs.append(F.count_if(F.col("dq_reason") == code).alias(f"_f{i}"))
    totals = classified.agg(*aggs)
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(code).alias("rule_code"), F.col(f"_v{i}").alias("violations"),
                 F.col(f"_f{i}").alias("first_failures"))
        for i, (code, _) in enumerate(rules)
    ])).alias("r")
    return (totals.select("_rows", per_rule)
                  .select("r.rule_code", "r.violations", "r.first_failures",
                          F.when(F.col("_rows") > 0, F.col("r.violations") / F.col("_rows")).alias("share")))


def region_repairs(silver: DataFrame, known: list[str], most_edits: int = 2) -> DataFrame:
    """One row per region of silver that is not among ``known``, with the known region meant.

    ``distance`` is the least number of characters to insert, delete or replace.
    A region is repaired if that is at most ``most_edits`` and a single known
    region is that near. Readings are summed first, so each spelling is compared once.
    """
    names = F.array(*map(F.lit, known)) if known else F.array().cast("array<string>")
    near = F.transform(names, lambda k: F.struct(F.levenshtein(F.col("region"), k).alias("distance"), k.alias("region")))
    spellings = (silver.groupBy("region").agg(F.count("*").alias("readings"), F.sum("energy_kwh").alias("energy_kwh"))
                 .filter(~F.array_contains(names, F.col("region"))).withColumn("_near", near)
                 .withColumn("distance", F.array_min("_near")["distance"]))
    single = F.size(F.filter("_near", lambda n: n["distance"] == F.col("distance"))) == 1
    repaired = F.when((F.col("distance") <= most_edits) & single, F.array_min("_near")["region"])
    return spellings.select("region", repaired.alias("repaired_region"), "distance", "readings", "energy_kwh")


def known_regions(tariffs: DataFrame) -> DataFrame:
    """Regions that have a tariff, spelled as in silver."""
    return tariffs.select(F.lower(trim_spaces("region")).alias("region")).filter("region IS NOT NULL").distinct()
