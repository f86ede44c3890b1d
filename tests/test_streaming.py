"""Streams give the same tables however their input is cut into batches and wherever they are stopped."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelmill.sources.tables import LandedTables
from panelmill.storage.keyed import KeyedTable
from panelmill.streaming import (
    daily_stats,
    final_tables_sql,
    group_means,
    scoring,
    sdmx_ingest,
)
from tests.made_up import (
    EARLY,
    LATE,
    make_dataset,
    land_rows,
    make_page,
    make_record,
    make_series,
)
from tests.support import assert_matches_sql, assert_rows, settings

UPSERTING_JOBS = [
    (sdmx_ingest.stream_sdmx_ingest, "sdmx_data", final_tables_sql.STREAM_SDMX_INGEST),
    (
        group_means.stream_income_group_means,
        "wb_observations",
        final_tables_sql.STREAM_INCOME_GROUP_MEANS,
    ),
    (
        daily_stats.stream_daily_indicator_stats,
        "wb_observations",
        final_tables_sql.STREAM_DAILY_INDICATOR_STATS,
    ),
]


def read_rows(folder, table) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{table}.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    UPSERTING_JOBS,
    ids=[job.__name__ for job, _, _ in UPSERTING_JOBS],
)
def test_a_stream_stopped_within_a_batch_loses_and_doubles_nothing(
    spark, made_up_dir, tmp_path, job, table, sql
):
    landed = tmp_path / "landed"
    output = tmp_path / "output"
    rows = read_rows(made_up_dir, table)
    shutil.copytree(
        made_up_dir / "wb_countries.parquet", landed / "wb_countries.parquet"
    )
    land_rows(landed, table, rows[0::3])
    assert_matches_sql(job(spark, landed, output), sql, landed)

    def apply_and_stop(*args, apply=KeyedTable.apply, **kwargs):
        apply(*args, **kwargs)
        raise InterruptedError

    land_rows(landed, table, rows[1::3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "apply", apply_and_stop)
        job(spark, landed, output)

    land_rows(landed, table, rows[2::3])
    assert_matches_sql(job(spark, landed, output), sql, made_up_dir)


def test_a_late_response_adds_cells_but_overwrites_nothing(spark, tmp_path):
    land_rows(
        tmp_path,
        "sdmx_data",
        [
            (
                9,
                EARLY,
                "r",
                make_dataset(
                    make_series("NA", "X", {"2017": 1}),
                    make_series("NA", "X", {"2017": 2}),
                ),
            )
        ],
    )
    query = sdmx_ingest.start_sdmx_ingest(
        LandedTables(spark, tmp_path).stream("sdmx_data"), tmp_path / "out", "1 second"
    )
    try:
        query.processAllAvailable()
        land_rows(
            tmp_path,
            "sdmx_data",
            [
                (
                    3,
                    LATE,
                    "r",
                    make_dataset(make_series("NA", "X", {"2016": 7, "2017": 8})),
                ),
                (4, LATE, "r", "{"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    stored = sdmx_ingest.observation_table(spark, tmp_path / "out").read()
    assert_rows(
        stored, [("A", "NA", "X", "2016", 7.0, 3), ("A", "NA", "X", "2017", 2.0, 9)]
    )


def test_means_follow_revisions_and_a_withdrawal_is_not_undone_by_an_older_record(
    spark, tmp_path
):
    countries = [
        {"name": name, "capitalCity": "X", "incomeLevel": {"value": group}}
        for name, group in ("aL", "bL", "cH")
    ]
    land_rows(tmp_path, "wb_countries", [(1, EARLY, "r", make_page(countries))])

    def means_after(*records):
        land_rows(
            tmp_path,
            "wb_observations",
            [
                make_record(number, "i", name, "2017", value)
                for number, name, value in records
            ],
        )
        return group_means.stream_income_group_means(
            spark, tmp_path, tmp_path / "out"
        ).drop("indicator_id", "year")

    assert_rows(
        means_after((1, "a", 1e300), (2, "b", 3.0), (3, "c", 5.0)),
        [("L", 2, 5e299), ("H", 1, 5.0)],
    )
    assert_rows(means_after((5, "a", 1.0), (6, "c", None)), [("L", 2, 2.0)])
    assert_rows(means_after((4, "c", 9.0)), [("L", 2, 2.0)])
    assert_rows(means_after(), [("L", 2, 2.0)])


def test_days_are_counted_in_utc(spark, tmp_path):
    land_rows(
        tmp_path, "wb_observations", [make_record(1, "i", "a", "2017", 1.0, LATE)] * 2
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows(
            daily_stats.stream_daily_indicator_stats(spark, tmp_path),
            [(date(2020, 2, 20), "i", 1, 0, 1.0, 1.0)],
        )


def test_scoring_resumes_with_the_stored_model_and_scores_each_row_once(
    spark, made_up_dir, tmp_path
):
    rows = read_rows(made_up_dir, "panel_archive")
    land_rows(tmp_path, "panel_archive", rows)
    first = scoring.stream_model_scoring(spark, tmp_path, tmp_path / "out").collect()
    # Without its note of the finished batch, the stream is as if it had been stopped just after writing it.
    for note in (tmp_path / "out" / "scoring" / "progress" / "commits").iterdir():
        note.unlink()
    land_rows(
        tmp_path, "panel_archive", [(row[0] + 10**6, *row[1:-1], 1e9) for row in rows]
    )
    again = scoring.stream_model_scoring(spark, tmp_path, tmp_path / "out")
    assert_rows(
        again,
        [*first, *[(row.row_id + 10**6, row.n_gaps, row.prediction) for row in first]],
    )
