from pyspark.sql import functions as F

from starload.functions.text import packed_id, unpacked_id
from starload.operators import joins
from starload.operators.picks import clean_layer_rows
from starload.sources.inputs import read_inputs


def test_packed_ids_come_back_unchanged(spark):
    ids = ["ab" * 16, "AB" * 16, "ab" * 15 + "a\n", "ab" * 16 + "\n", "", "é\x00", "\x01" + "a" * 15, "a" * 16, None]
    found = (spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id(F.col("id")))
             .withColumn("text", unpacked_id(F.col("packed"))).collect())
    assert all(r.text == r.id for r in found)
    assert len({r.packed and bytes(r.packed) for r in found}) == len(ids)
    assert len(found[0].packed) == 17


def test_ids_are_packed_before_the_wide_fact_is_shuffled(spark, data_root):
    raw = read_inputs(spark, f"{data_root}/sf0.001")
    rows = clean_layer_rows(joins.wide_fact_from_raw(raw.orders, raw.items, raw.customers, raw.products))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert dealt and "unhex" in plan.lower()
    assert rows.schema["order_id"].dataType.simpleString() == "string"
