"""Plan shapes that matter at scale: no Cartesian product of inputs, no
per-row Python in relational jobs, pruned and filtered scans, and one
exchange per side of the attribution join."""

import os

import pytest

from clickyield.operators import attribution
from clickyield.plans import features, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_attribution_shuffles_each_side_once(spark, base):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(warehouse.attributed_rows(spark, base))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning(click_id") == 2
    assert "CartesianProduct" not in plan
    assert "PushedFilters: [In(source, [2,5])]" in plan or "In(source" in plan


def test_leaderboard_reads_only_needed_click_columns(spark, base):
    # The totals are stored before they are ranked, so the click scan is in their plan.
    plan = attribution.publisher_totals(warehouse.attributed_rows(spark, base))._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema: struct<click_id:string,source" in line]
    assert schemas and all("sdk_version" not in s and "inner_subid" not in s for s in schemas)


@pytest.mark.parametrize(
    "job",
    [warehouse.conversion_summaries, features.trailing_dimension_stats, features.device_history, features.negative_capping],
)
def test_relational_jobs_stay_in_the_jvm(spark, base, job):
    plan = _plan(job(spark, base))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan
