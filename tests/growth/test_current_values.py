import pytest

from panelmill.sources.observations import current_values
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_COUNTRIES, N_INDICATORS
from tests.support import assert_rows, work_done


@pytest.mark.parametrize("n_countries", [N_COUNTRIES, 2 * N_COUNTRIES])
def test_task_size_stays_bounded_as_cell_count_grows(spark, records, n_countries):
    with work_done(spark) as metrics:
        counts = (
            current_values(records(n_countries=n_countries))
            .groupBy("year", "value")
            .count()
        )
        assert_rows(counts, [(2017, 1.0, n_countries * N_INDICATORS)])
    assert metrics["rows_per_task"] < MAX_ROWS_PER_TASK
