from panelmill.operators.lookup import Lookup
from panelmill.streaming.group_means import means_table, update_means
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_CELLS, N_COUNTRIES, N_INDICATORS
from tests.support import assert_rows, settings, work_done


def test_large_country_lookup_does_not_reshuffle_cells(spark, records, tmp_path):
    countries = spark.range(N_COUNTRIES).selectExpr(
        "concat('land ', id) AS country_name", "'all' AS income_group"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}), work_done(
        spark
    ) as metrics:
        update_means(records(), Lookup(countries), tmp_path)
    means = means_table(spark, tmp_path).read().select("n_countries", "mean_value")
    assert_rows(means, [(N_COUNTRIES, 1.0)] * N_INDICATORS, tolerance=0)
    assert (
        metrics["rows_shuffled"] < 2.1 * N_CELLS
        and metrics["rows_per_task"] < MAX_ROWS_PER_TASK
    )
