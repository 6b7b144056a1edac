"""Physical plans: no Python in the hot path, no cartesian products, pruning."""

import datetime as dt

from starload.plans import audit, prepare


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_fact_and_clean_layer_stay_in_the_jvm(spark, data_root):
    for df in (prepare.build_fact(spark, f"{data_root}/sf0.001"),
               prepare.clean_layer_frame(spark, f"{data_root}/sf0.001"),
               audit.current_orders(spark, f"{data_root}/sf0.001")):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_per_key_picks_limit_before_the_shuffle(spark, data_root):
    p = plan(audit.current_orders(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_needed_columns(spark, data_root):
    p = plan(audit.late_arrivals(spark, f"{data_root}/sf0.001"))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "order_status" not in schema and "customer_id" not in schema
    assert "order_purchase_timestamp" in schema
