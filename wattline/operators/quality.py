"""Quality metrics, the promotion gate, layer counts, run audit rows and
table-level data contracts. Each result is a small DataFrame, so it can be
stored and queried like any other table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.timeparts import utc_date
from wattline.operators.curate import REJECTED, VALID, rule_conditions
from wattline.schemas import AUDIT_SCHEMA, READING_KEYS


class QualityGateError(ValueError):
    """A batch failed the promotion gate."""


def quality_metrics(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row: total, rejected and duplicate-key rows and the three rates.

    Duplicates are rows minus distinct key tuples, with NULL equal to NULL
    (the key is wrapped in a struct, which is never NULL itself) and rejected
    rows included. valid_rate is 1 - rejection_rate. Empty input gives zeros.
    A single aggregate, so the input is scanned once. It only counts, so Spark
    groups the keys by hashing and never sorts the rows.
    """
    keys = keys or READING_KEYS
    has_status = "dq_status" in classified.columns
    rejected = F.count_if(F.col("dq_status") == REJECTED) if has_status else F.lit(0)
    m = classified.agg(
        F.count(F.lit(1)).alias("total_rows"),
        rejected.cast("long").alias("rejected_rows"),
        F.count_distinct(F.struct(*keys)).alias("_distinct_keys"))
    total = F.col("total_rows").cast("double")
    rej_rate = F.when(F.col("total_rows") > 0, F.col("rejected_rows") / total).otherwise(F.lit(0.0))
    return (m.withColumn("duplicate_rows", (F.col("total_rows") - F.col("_distinct_keys")).cast("long"))
             .select("total_rows", "rejected_rows", "duplicate_rows",
                     rej_rate.alias("rejection_rate"),
                     F.when(F.col("total_rows") > 0, F.col("duplicate_rows") / total).otherwise(F.lit(0.0))
                     .alias("duplicate_rate"),
                     F.when(F.col("total_rows") > 0, F.lit(1.0) - rej_rate).otherwise(F.lit(0.0)).alias("valid_rate")))


def quality_gate(metrics: DataFrame, most_rejected: float = 0.02, most_repeated: float = 0.01,
                 least_valid: float = 0.98) -> DataFrame:
    """The metrics plus ``passed``; empty input never passes.

    The limits are shares of all rows: rejected ones, those that repeat a key, and valid ones.
    """
    passed = ((F.col("total_rows") > 0)
              & (F.col("rejection_rate") <= most_rejected)
              & (F.col("duplicate_rate") <= most_repeated)
              & (F.col("valid_rate") >= least_valid))
    return metrics.withColumn("passed", passed)


def gate_failure_message(rejection_rate: float, duplicate_rate: float, valid_rate: float) -> str:
    return ("Data-quality gate failed: "
            f"rejection_rate={rejection_rate:.2%}, duplicate_rate={duplicate_rate:.2%}, valid_rate={valid_rate:.2%}")


def enforce_gate(gate: DataFrame) -> dict:
    """Fetch the one gate row; raise ``QualityGateError`` when it did not pass."""
    row = gate.first()
    result = row.asDict() if row is not None else {}
    if not result.get("passed"):
        raise QualityGateError(gate_failure_message(result.get("rejection_rate") or 0.0,
                                                    result.get("duplicate_rate") or 0.0,
                                                    result.get("valid_rate") or 0.0))
    return result


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per named layer with its exact row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def iso_utc(moment: dt.datetime) -> str:
    """ISO-8601 text of an instant in UTC; a naive value is taken as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(dt.timezone.utc).isoformat()


def audit_row(spark: SparkSession, pipeline_name: str, run_id: str, environment: str, layer: str, status: str,
              input_rows: int, output_rows: int, rejected_rows: int, started_at: dt.datetime,
              completed_at: dt.datetime, error_message: str | None = None) -> DataFrame:
    """One audit record as a one-row DataFrame, ready to append to the audit table."""
    return spark.createDataFrame([(pipeline_name, run_id, environment, layer, status, int(input_rows),
                                   int(output_rows), int(rejected_rows), iso_utc(started_at),
                                   iso_utc(completed_at), error_message)], AUDIT_SCHEMA)


def duplicate_key_report(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys that arrived more than once among VALID rows, and how their copies
    differ. A first count per key finds the few that repeat; only their rows go
    through the distinct counts. Both aggregates combine on the map side, so a
    key with millions of copies never lands whole in one task."""
    keys = keys or READING_KEYS
    valid = classified.filter(F.col("dq_status") == VALID)
    repeated = (valid.groupBy(*keys)
                     .agg(F.count(F.lit(1)).alias("row_count"), F.min("ingested_at").alias("first_ingested_at"),
                          F.max("ingested_at").alias("last_ingested_at"))
                     .filter(F.col("row_count") > 1))
    per_key = [*keys, "row_count", "first_ingested_at", "last_ingested_at"]
    in_latest = F.when(F.col("ingested_at") == F.col("last_ingested_at"), F.col("energy_kwh"))
    return (valid.join(repeated, keys).groupBy(*per_key)
                 .agg(F.count_distinct("energy_kwh").alias("distinct_values"),
                      F.count_distinct("source_file").alias("file_count"),
                      F.count_distinct(in_latest).alias("_latest_values"))
                 .select(*keys, "row_count", "distinct_values", "file_count", "first_ingested_at",
                         "last_ingested_at", (F.col("_latest_values") >= 2).alias("tied_latest")))


def late_arrival_profile(classified: DataFrame) -> DataFrame:
    """Row and meter counts per whole day (rounded down) from reading to ingestion."""
    micros = F.unix_micros("ingested_at") - F.unix_micros("reading_timestamp")
    days = ((micros - F.pmod(micros, F.lit(86_400_000_000))) / F.lit(86_400_000_000)).cast("long")
    return (classified.filter(F.col("dq_status") == VALID)
                      .withColumn("lateness_days", days)
                      .groupBy("lateness_days")
                      .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("meter_id").alias("meter_count")))


def _check(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("check_name"), F.col("violations").cast("long").alias("violations"))


def data_contract_checks(silver: DataFrame, fact: DataFrame, versions: DataFrame, accounts: DataFrame,
                         statements: DataFrame) -> DataFrame:
    """Table-level contracts, one row each with a violation count and ``passed``."""
    keys = READING_KEYS
    silver_meters = silver.select("meter_id").distinct()
    dup = silver.groupBy(*keys).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("violations"))
    null_key = fact.agg(F.count_if(F.col("meter_key").isNull()).alias("violations"))
    unknown_meter = (accounts.join(silver_meters, "meter_id", "left_anti")
                             .agg(F.count(F.lit(1)).alias("violations")))
    unknown_account = (statements.join(accounts.select("account_id"), "account_id", "left_anti")
                                 .agg(F.count(F.lit(1)).alias("violations")))
    multi_current = (versions.filter(F.col("is_current")).groupBy("meter_id").count()
                             .filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("violations")))
    # Sorted by start, a version overlaps an earlier one exactly when it starts
    # before the latest end seen so far; empty intervals overlap nothing.
    by_start = Window.partitionBy("meter_id").orderBy("effective_from", "meter_key") \
        .rowsBetween(Window.unboundedPreceding, -1)
    spans = versions.filter(F.col("effective_from") < F.col("effective_to"))
    overlapping = (spans.withColumn("_prev_end", F.max("effective_to").over(by_start))
                        .filter(F.col("effective_from") < F.col("_prev_end"))
                        .select("meter_id").distinct().agg(F.count(F.lit(1)).alias("violations")))
    checks = [
        _check("silver_duplicate_keys", dup),
        _check("fact_null_meter_key", null_key),
        _check("account_unknown_meter", unknown_meter),
        _check("statement_unknown_account", unknown_account),
        _check("meter_multiple_current", multi_current),
        _check("meter_overlapping_versions", overlapping),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("violations") == 0)


def validity_overlaps(periods: DataFrame) -> DataFrame:
    """Unbroken runs of days on which an owner has at least two valid periods.

    ``periods`` has source_table, owner, first_day and end_day (exclusive; NULL:
    open). Starts and ends are summed per day and swept in order, so periods are
    never paired with each other.
    """
    end = F.coalesce("end_day", F.lit("9999-12-31").cast("date"))
    group = ["source_table", "owner"]
    steps = (periods.filter(F.col("first_day") < end)
             .select(*group, F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("step")),
                                               F.struct(end.alias("day"), F.lit(-1).alias("step")))).alias("e"))
             .groupBy(*group, "e.day").agg(F.sum("e.step").alias("step")))
    in_order = Window.partitionBy(*group).orderBy("day")
    valid = steps.withColumns({"valid": F.sum("step").over(in_order), "until": F.lead("day").over(in_order)})
    starts = (F.col("valid") >= 2) & (F.coalesce(F.lag("valid").over(in_order), F.lit(0)) < 2)
    return (valid.withColumn("run", F.sum(starts.cast("int")).over(in_order)).filter("valid >= 2")
            .groupBy(*group, "run").agg(F.min("day").alias("overlap_start"), F.max("until").alias("overlap_end"),
                                        F.max("valid").alias("most_periods")).drop("run"))


def rule_violation_alerts(classified: DataFrame, least_violations: int = 5, times_usual: float = 2.0) -> DataFrame:
    """Violations of every rule per ingestion day, with an alert where the rate jumps.

    ``usual_rate`` is that of the seven calendar days before. A day alerts with at
    least ``least_violations`` and a rate above ``times_usual`` times the usual one.
    """
    rules = rule_conditions()
    days = classified.filter(F.col("ingested_at").isNotNull()).groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("total_rows"), *[F.count_if(F.coalesce(broken, F.lit(False))).alias(code) for code, broken in rules])
    per_rule = days.select("ingest_date", "total_rows", F.explode(F.array(*[
        F.struct(F.lit(code).alias("rule_code"), F.col(code).alias("violations")) for code, _ in rules])).alias("r")).select(
        "ingest_date", "r.rule_code", "total_rows", "r.violations")
    week = Window.partitionBy("rule_code").orderBy(F.unix_date("ingest_date")).rangeBetween(-7, -1)
    rate, usual = F.col("violations") / F.col("total_rows"), F.sum("violations").over(week) / F.sum("total_rows").over(week)
    return (per_rule.withColumns({"violation_rate": rate, "usual_rate": usual})
            .withColumn("alert", F.coalesce((F.col("violations") >= least_violations)
                                            & (F.col("violation_rate") > times_usual * F.col("usual_rate")), F.lit(False))))
