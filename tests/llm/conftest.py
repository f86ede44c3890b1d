from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows

# Column names that collide with the operators' temporary columns or require quoting.
EXTRA_COLUMNS = (
    "key",
    "id",
    "node",
    "offset",
    "count",
    "label",
    "weight",
    "_salt",
    "_range",
    "a.b",
    "c`d",
)


@pytest.fixture
def on_odd_rows(frame):
    """Return a helper that runs an operator on edge-case rows and on empty input, with colliding extra columns.

    The helper checks that every input row and its columns are preserved, then returns the output rows. `replaced`
    names an output column that is also added to the input and must be overwritten.
    """

    def run_and_check(operator, replaced: str) -> list:
        def make_input_df(rows: list[tuple]) -> DataFrame:
            extras = {name: lit("extra") for name in (*EXTRA_COLUMNS, replaced)}
            return (
                frame(rows, DOCUMENT_SCHEMA)
                .withColumns(extras)
                .withColumn("notes", create_map(lit(1), lit(2)))
            )

        result = operator(make_input_df(edge_case_rows()))
        empty_result = operator(make_input_df([]))
        rows = result.collect()
        assert Counter(row[:4] for row in rows) == Counter(edge_case_rows())
        assert all(row[name] == "extra" for row in rows for name in EXTRA_COLUMNS)
        assert result.columns.count(replaced) == 1 and all(
            row[replaced] != "extra" for row in rows
        )
        assert empty_result.dtypes == result.dtypes and empty_result.collect() == []
        return rows

    return run_and_check
