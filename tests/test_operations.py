"""Per-operation queries against DuckDB SQL."""

from __future__ import annotations

import pytest

from staylens.plans import operations
from tests.conftest import assert_same_rows, duck_rows, rows_of, tables_dir

CASES = [
    (operations.group_count, operations.GROUP_COUNT_SQL),
    (operations.having_min_count, operations.HAVING_MIN_COUNT_SQL),
    (operations.count_distinct, operations.COUNT_DISTINCT_SQL),
    (operations.conditional_counts, operations.CONDITIONAL_COUNTS_SQL),
    (operations.top_k, operations.TOP_K_SQL),
    (operations.lowercase, operations.LOWERCASE_SQL),
    (operations.array_size, operations.ARRAY_SIZE_SQL),
    (operations.filter_in_ci, operations.FILTER_IN_CI_SQL),
    (operations.select_columns, operations.SELECT_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operation_matches_sql(spark, fn, sql, scale):
    tdir = tables_dir(scale)
    assert_same_rows(rows_of(fn(spark, tdir)), duck_rows(sql, tdir, ["listings"]))
