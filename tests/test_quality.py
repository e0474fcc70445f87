"""Quality metrics, the promotion gate and its error, contract checks."""

import pytest

from wattline.operators import quality

SCHEMA = "meter_id string, reading_timestamp string, dq_status string"


def metrics(spark, rows, **limits):
    df = spark.createDataFrame(rows, SCHEMA)
    return quality.quality_gate(quality.quality_metrics(df), **limits).first()


def test_clean_input_passes(spark):
    r = metrics(spark, [("MTR001", "2026-08-01 00:00:00", "VALID"), ("MTR002", "2026-08-01 00:00:00", "VALID")])
    assert r.passed and r.valid_rate == 1.0 and r.duplicate_rows == 0


def test_gate_fails_on_rejects_alone(spark):
    """Ten distinct readings of one hour, three of them rejected."""
    rows = [(f"M{i}", "2025-02-03 10:00:00", "REJECTED" if i % 4 == 1 else "VALID") for i in range(10)]
    r = metrics(spark, rows, most_rejected=0.25, most_repeated=0.0, least_valid=0.5)
    assert (r.passed, r.rejected_rows, r.duplicate_rows) == (False, 3, 0)


def test_empty_input_gives_zeros_and_fails(spark):
    r = metrics(spark, [])
    assert (r.total_rows, r.rejected_rows, r.duplicate_rows, r.rejection_rate, r.valid_rate, r.passed) == \
        (0, 0, 0, 0.0, 0.0, False)


def test_two_rejects_in_a_hundred_keys_pass(spark):
    rows = [(f"M{i}", "t0", "REJECTED" if i < 2 else "VALID") for i in range(100)]
    r = metrics(spark, rows)
    assert r.passed and r.rejection_rate == 0.02


def test_null_keys_count_as_equal_duplicates(spark):
    rows = [("M1", None, "REJECTED"), ("M1", None, "REJECTED"), ("M2", "t", "VALID")]
    assert metrics(spark, rows).duplicate_rows == 1


def test_valid_rate_uses_double_arithmetic(spark):
    rows = [(f"M{i}", "t", "REJECTED" if i < 7 else "VALID") for i in range(100)]
    r = metrics(spark, rows, most_rejected=0.10, most_repeated=0.01, least_valid=0.93)
    assert r.valid_rate == 1 - 7 / 100 and r.valid_rate < 0.93 and not r.passed


def test_enforcing_a_failed_gate_raises_with_rates(spark):
    rows = [("M1", "t", "VALID"), ("M2", "t", "REJECTED")]
    gate = quality.quality_gate(quality.quality_metrics(spark.createDataFrame(rows, SCHEMA)))
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_gate(gate)
    assert str(err.value) == ("Data-quality gate failed: rejection_rate=50.00%, duplicate_rate=0.00%, "
                              "valid_rate=50.00%")


def test_contract_checks_on_small_tables(spark, small_root):
    from wattline.plans import queries
    checks = {r.check_name: r for r in queries.data_contract_checks(spark, small_root).collect()}
    assert checks["silver_duplicate_keys"].violations == 0 and checks["silver_duplicate_keys"].passed
    assert checks["fact_null_meter_key"].violations == 0
    assert set(checks) == {"silver_duplicate_keys", "fact_null_meter_key", "account_unknown_meter",
                           "statement_unknown_account", "meter_multiple_current", "meter_overlapping_versions"}


def test_overlapping_versions_are_found_without_pairing(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    v = spark.createDataFrame(
        [("A", 1, dt.date(2024, 1, 1), dt.date(2024, 6, 1)), ("A", 2, dt.date(2024, 6, 1), dt.date(9999, 12, 31)),
         ("B", 3, dt.date(2024, 1, 1), dt.date(2024, 6, 2)), ("B", 4, dt.date(2024, 6, 1), dt.date(9999, 12, 31)),
         ("C", 5, dt.date(2024, 1, 1), dt.date(2024, 1, 1)), ("C", 6, dt.date(2024, 1, 1), dt.date(9999, 12, 31))],
        "meter_id string, meter_key bigint, effective_from date, effective_to date").withColumn(
        "is_current", F.lit(False)).withColumn("region", F.lit("n"))
    empty = spark.createDataFrame([], "meter_id string, reading_timestamp timestamp, meter_key bigint")
    accounts = spark.createDataFrame([], "account_id bigint, meter_id string")
    statements = spark.createDataFrame([], "account_id bigint")
    checks = {r.check_name: r.violations for r in quality.data_contract_checks(
        empty, empty, v, accounts, statements).collect()}
    assert checks["meter_overlapping_versions"] == 1
