from datetime import datetime

from starload.operators.reports import sales_cube


def test_sales_are_not_repeated_for_each_level(spark):
    fact = spark.createDataFrame(
        [("o1", 1, "c1", "p1", datetime(2024, 1, 5), 1), ("o1", 2, "c1", "p2", datetime(2024, 1, 5), 2),
         ("o2", 1, "c2", "p1", None, 4), ("o3", 1, "c3", "p3", datetime(2024, 2, 1), None)],
        "order_id string, order_item_id int, customer_id string, product_id string, "
        "order_purchase_timestamp timestamp_ntz, total_price int").selectExpr(
            "* except (total_price)", "cast(total_price as decimal(18,2)) as total_price")
    customers = spark.createDataFrame([("c1", "u1", "SP"), ("c2", "u1", None), ("c3", None, "SP")],
                                      "customer_id string, customer_unique_id string, customer_state string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "toys"), ("p3", None)],
                                     "product_id string, product_category_name string")
    cube = sales_cube(fact, customers, products)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert found[False, False, False, None, None, None] == (3, 1, 4, 7)
    assert found[False, True, False, None, None, None] == (1, 1, 1, 4)
    assert found[False, True, False, None, "SP", None] == (2, 1, 3, 3)
    assert found[True, True, True, "2024-01", "SP", "toys"] == (1, 1, 2, 3)
    assert found[True, False, False, "2024-02", None, None] == (1, 0, 1, 0)
    assert len(found) == 1 + 3 + 2 + 2 + 3 + 3 + 3 + 3
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    assert sales_cube(fact.limit(0), customers, products).isEmpty()
