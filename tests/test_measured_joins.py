"""Check that join strategy follows measured table size, not Spark's estimate, at the default broadcast threshold."""

import pytest
from pyspark.sql import DataFrame

from panelmill.operators.joins import audit_translation, translate_key
from panelmill.operators.lookup import Lookup
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.sizes import broadcast_limit, hide_from_optimizer
from tests.support import assert_rows, executed_plan, settings

N_NAMES = 200_000


@pytest.fixture(scope="module")
def exploded(spark) -> DataFrame:
    """Return about 20 MB of rows exploded from a single row, so Spark estimates their size at a few bytes."""
    codes_df = spark.range(1).selectExpr(
        f"explode(sequence(id, id + {N_NAMES - 1})) AS code"
    )
    return codes_df.selectExpr("code", "sha2(string(code), 256) AS long_name")


@pytest.fixture(scope="module")
def large(exploded) -> Lookup:
    return Lookup(exploded)


def broadcast_columns(df: DataFrame) -> set[str]:
    """Execute the plan and return the names of the broadcast columns."""
    df._jdf.queryExecution().toRdd().count()
    columns = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "BroadcastExchange":
            columns.update(node.schema().fieldNames())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return columns


def facts(spark, code_expr: str = "id * 7") -> DataFrame:
    return hide_from_optimizer(
        spark.range(60_000).selectExpr(f"{code_expr} AS code", "id AS fact")
    )


def test_spark_auto_broadcasts_underestimated_table(spark, exploded, large):
    assert large.measures["n_bytes"] > broadcast_limit(spark) > 0
    assert "long_name" in broadcast_columns(
        facts(spark).join(exploded.checkpoint(), "code")
    )


@pytest.mark.parametrize(
    "code", ["id * 7", "if(id % 3 = 0, 5, id * 7)"], ids=["even", "hot_key"]
)
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_not_broadcast(spark, large, code, how):
    joined_df = large.join(facts(spark, code), ["code"], how, row_key="fact")
    assert "long_name" not in broadcast_columns(joined_df)
    assert (
        joined_df.where("long_name IS NOT NULL").count()
        == facts(spark, code).where(f"code < {N_NAMES}").count()
    )


def test_large_lookup_is_not_broadcast_in_direct_dataframe_join(spark, exploded, large):
    for lookup_df in (
        large.hinted,
        large.frame,
        large.where("code % 2 = 0").hinted,
        pin(exploded),
    ):
        assert "long_name" not in broadcast_columns(
            facts(spark).join(lookup_df, "code")
        )


def test_translate_key_broadcasts_only_small_mappings(spark, exploded):
    small_df = exploded.where("code < 1000")
    assert "long_name" not in broadcast_columns(
        translate_key(facts(spark), exploded, "code", "long_name")
    )
    assert "Exchange hashpartitioning" not in executed_plan(
        translate_key(facts(spark), small_df, "code", "long_name")
    )


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', 500)",
        "array_repeat(1D, 125)",
        "named_struct('a b', array(array(repeat('x', 1000), NULL), NULL))",
        "map(1, cast(repeat('x', 1000) AS binary))",
    ],
)
def test_measured_size_includes_nested_values(spark, value):
    _, metrics = checkpoint_and_measure(
        spark.range(20).selectExpr(f"if(id < 10, {value}, NULL) AS value")
    )
    assert 10_000 < metrics["n_bytes"] < 12_000


def test_pin_preserves_duplicate_column_names_and_invalid_utf8(spark, any_scale):
    checkpointed_df = pin(
        spark.range(1).selectExpr("id", "cast(X'FF41' AS string) AS id")
    )
    assert checkpointed_df.columns == ["id", "id"]
    assert_rows(
        checkpointed_df.toDF("number", "text").selectExpr("hex(text)"), [("FF41",)]
    )


def test_hide_from_optimizer_preserves_file_splits(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("line\n" * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = hide_from_optimizer(spark.read.text(str(tmp_path)))
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() == 10


def test_audit_translation_matches_translate_key_row_counts(frame, any_scale):
    df = frame([("A",)] * 3 + [("B",)] * 2 + [("C",), (None,)], "area string")
    lookup = frame(
        [("A", "One"), ("B", "Two"), ("B", "Deux"), ("D", "Four"), (None, "X")],
        "code string, name string",
    )
    assert_rows(
        audit_translation(df, lookup, "area", "name", listed_as="code"),
        [("A", "One", "kept", 3, 1, 3), ("B", "Deux", "multiplied", 2, 2, 4)]
        + [(area, None, "lost", 1, 0, 0) for area in ("C", None)],
    )
    assert translate_key(df, lookup, "area", "name", listed_as="code").count() == 7
