"""Physical plans: built-in expressions only, pruned scans, no cross products."""

from __future__ import annotations

import pytest

from cobuy.plans import  recommend


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [recommend.recommendations, recommend.item_similarity
     ],
)
def test_no_python_or_cross_product(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(recommend.recommendations(spark, small_dir))
    assert "ReadSchema: struct<pedxpro_ped_id:bigint,pedxpro_pro_id:string>" in plan
    assert "ReadSchema: struct<ped_id:bigint,ped_usu_id:bigint>" in plan
    assert "ReadSchema: struct<pro_id:bigint>" in plan
    assert "pro_descripcion" not in plan


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(recommend.recommendations(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_pair_join_keeps_an_explicit_partition_count(spark, small_dir):
    # Adaptive execution must not merge the small input of the pair
    # explosion into a few tasks; the repartition by (customer, salt) keeps
    # the configured count.
    plan = _plan(recommend.recommendations(spark, small_dir))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert "hashpartitioning(user_id" in plan
    assert any(
        "salt" in line and f", {partitions}), REPARTITION_BY_NUM" in line for line in plan.splitlines()
    )
