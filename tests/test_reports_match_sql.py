"""Every report that DuckDB SQL can state is compared with it as a multiset
(floats within tolerance), on the small scale and on the odd tables with
nulls, repeated rows and repeated keys."""

import pytest

from frames import compare, duckdb_result, spark_result
from wattline.plans import expected_sql, queries

ORDERED = {"kpi_report"}


@pytest.mark.parametrize("name", sorted(expected_sql.ALL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, name, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_result(getattr(queries, name)(spark, root))
    want = duckdb_result(expected_sql.ALL[name], root)
    assert compare(got, want, ordered=name in ORDERED) == []
