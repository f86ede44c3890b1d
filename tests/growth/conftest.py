"""Fixtures for tables too large for the session's eight shuffle partitions under a low rows-per-task limit."""

import pytest

from panelmill.operators.lookup import ROWS_PER_TASK_SETTING, Lookup
from tests.support import settings

N_INDICATORS, N_COUNTRIES = 40, 7000
N_CELLS = N_INDICATORS * N_COUNTRIES
MAX_ROWS_PER_TASK = 24_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: "10000"}):
        yield


@pytest.fixture
def records(spark):
    """Return a factory that generates a record per country and indicator. As in a file, the year is not a literal."""

    def make_records(
        first_id: int = 0, n_countries: int = N_COUNTRIES, value: str = "1"
    ):
        return spark.range(n_countries * N_INDICATORS).selectExpr(
            f"id + {first_id} AS record_id",
            "timestamp '2020-01-01' AS fetched_at",
            f"string(id % {N_INDICATORS}) AS indicator_id",
            f"named_struct('id', 'X', 'value', concat('land ', id div {N_INDICATORS})) AS country",
            "if(id < 0, '2016', '2017') AS obs_date",
            f"double({value}) AS obs_value",
        )

    return make_records


@pytest.fixture
def catalog(spark):
    exprs = [
        "string(id) AS indicator_id",
        "concat('share ', id) AS indicator",
        "id AS first_seen",
    ]
    return Lookup(spark.range(N_INDICATORS).selectExpr(*exprs))
