"""Tests that the cost of an incremental update scales with batch size rather than table size."""

import pyarrow.parquet as pq
import pytest

from panelmill.operators.lookup import Lookup
from panelmill.plans.upkeep import cell_table, merge_observations
from panelmill.streaming.daily_stats import stats_table, update_stats
from panelmill.streaming.group_means import means_table, update_means
from tests.support import assert_rows, work_done

N_INDICATORS, N_COUNTRIES = 50, 8000
N_STORED = N_INDICATORS * N_COUNTRIES


@pytest.fixture
def records(spark):
    """Return a factory that builds one record per indicator for each of the first ``n_countries`` countries."""

    def make_records(first_id: int, n_countries: int, value: float):
        return spark.range(n_countries * N_INDICATORS).selectExpr(
            f"id + {first_id} AS record_id",
            "timestamp '2020-01-01' AS fetched_at",
            f"string(id % {N_INDICATORS}) AS indicator_id",
            f"named_struct('id', 'X', 'value', md5(string(id div {N_INDICATORS}))) AS country",
            "'2017' AS obs_date",
            f"double({value}) AS obs_value",
        )

    return make_records


def test_small_upsert_reads_and_shuffles_a_fraction_of_the_table(
    spark, records, tmp_path, any_scale
):
    table = cell_table(spark, tmp_path)
    merge_observations(table, records(0, N_COUNTRIES, 1))
    with work_done(spark) as metrics:
        assert merge_observations(table, records(N_STORED, 6, 2)) == 6 * N_INDICATORS
    assert (
        0 < metrics["rows_read"] < N_STORED / 10
        and metrics["rows_shuffled"] < N_STORED / 100
    )


def test_upsert_reads_only_files_in_affected_buckets(spark, records, tmp_path):
    table = cell_table(spark, tmp_path)
    batch = records(N_STORED, 6, 2)
    merge_observations(table, records(0, 2000, 1))
    names = {row.value for row in batch.select("country.value").collect()}
    files = list(tmp_path.rglob("*.parquet"))
    unaffected = [
        file
        for file in files
        if names.isdisjoint(pq.ParquetFile(file).read()["country_name"].to_pylist())
    ]
    for file in unaffected:
        file.write_text("spoiled on purpose")
    assert (
        len(unaffected) > 0.8 * len(files)
        and merge_observations(table, batch) == 6 * N_INDICATORS
    )


def test_full_read_shuffles_only_changed_rows(spark, records, tmp_path, any_scale):
    table = cell_table(spark, tmp_path)
    merge_observations(table, records(0, 2000, 1))
    merge_observations(table, records(N_STORED, 6, 2))
    with work_done(spark) as metrics:
        assert_rows(
            table.read().groupBy("value").count(),
            [(1.0, 1994 * N_INDICATORS), (2.0, 6 * N_INDICATORS)],
        )
    assert metrics["rows_shuffled"] < 2000 * N_INDICATORS / 50


def test_running_means_update_avoids_full_scan_and_shuffle(spark, records, tmp_path):
    groups = Lookup(
        spark.range(N_COUNTRIES).selectExpr(
            "md5(string(id)) AS country_name", "'all' AS income_group"
        )
    )
    update_means(records(0, N_COUNTRIES, 1), groups, tmp_path)
    with work_done(spark) as metrics:
        update_means(records(N_STORED, 8, 1001), groups, tmp_path)
    assert (
        metrics["rows_read"] < N_STORED / 8 and metrics["rows_shuffled"] < N_STORED / 50
    )
    means = means_table(spark, tmp_path).read().select("n_countries", "mean_value")
    assert_rows(means, [(N_COUNTRIES, 2.0)] * N_INDICATORS, tolerance=0)


def test_daily_stats_update_avoids_full_scan(spark, records, tmp_path):
    update_stats(records(0, N_COUNTRIES, 1), tmp_path)
    with work_done(spark) as metrics:
        update_stats(records(N_STORED - N_INDICATORS, 3, 1), tmp_path)
    assert metrics["rows_read"] < N_STORED / 10
    assert_rows(
        stats_table(spark, tmp_path).read().select("n_records"),
        [(N_COUNTRIES + 2,)] * N_INDICATORS,
    )
