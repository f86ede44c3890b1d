import pytest

from panelmill.plans.datasets import with_rejection_reason
from tests.support import assert_rows, settings, work_done


@pytest.mark.parametrize("threshold", ["10k", "-1"])
def test_large_code_lists_shuffle_only_invalid_rows(spark, frame, threshold):
    observations = spark.range(100_000, numPartitions=2).selectExpr(
        "id AS payload_id",
        "if(id % 2 = 0, 'FAS', 'ANY') AS dataset_id",
        "'A' AS freq",
        "'ATM' AS code",
    )
    observations = observations.selectExpr(
        "*", "string(nullif(payload_id div 200, 0)) AS area"
    )
    dimensions = frame(
        [("FAS", 1, "REF_AREA", "AREAS"), ("ANY", 1, "REF_AREA", None)],
        "dataset_id string, payload_id bigint, concept string, list_id string",
    )
    codes = spark.range(5, 500).selectExpr("'AREAS' AS list_id", "string(id) AS code")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), work_done(spark) as metrics:
        reasons = (
            with_rejection_reason(observations, dimensions, codes)
            .groupBy("dataset_id", "reason")
            .count()
        )
        assert_rows(
            reasons,
            [
                ("ANY", None, 50_000),
                ("FAS", None, 49_500),
                ("FAS", "unlisted area", 500),
            ],
        )
    # With broadcast joins disabled, even the join to the dataset structures needs a shuffle.
    assert threshold == "-1" or metrics["rows_shuffled"] < 10_000
