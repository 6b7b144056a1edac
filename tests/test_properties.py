"""Laws of the load: unique keys, resolvable references, exact text round trips."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import casts as X
from starload.plans import pipeline as PL
from starload.sources.delimited import as_text, read_csv_text, write_csv


def test_warehouse_keys_unique_and_references_resolve(spark, data_root, scratch):
    t = PL.Targets(f"{scratch}/wh")
    PL.etl_run(spark, f"{data_root}/sf0.001", t, label="1")
    fact, dc, dp = PL.read_fact(spark, t), PL.read_dim_customers(spark, t), \
        PL.read_dim_products(spark, t)
    for df, keys in ((fact, S.FACT_KEY), (dc, ["customer_id"]), (dp, ["product_id"])):
        assert df.groupBy(*keys).count().where("count > 1").count() == 0
        assert df.where(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0
    assert fact.join(dc, "customer_id", "left_anti").count() == 0
    assert fact.join(dp, "product_id", "left_anti").count() == 0
    clean = PL.read_clean_layer(spark, t).select(*S.FACT_KEY)
    assert sorted(clean.collect()) == sorted(fact.select(*S.FACT_KEY).collect())


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"é\n\r1NA')),
                                     max_size=8))
moneys = st.one_of(st.none(), st.decimals(min_value=Decimal("-9999999999.99"),
                                          max_value=Decimal("9999999999.99"), places=2))
doubles = st.one_of(st.none(), st.floats(min_value=-1e12, max_value=1e12, allow_nan=False))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1),
                                          max_value=dt.datetime(2100, 1, 1))
                  .map(lambda d: d.replace(microsecond=0)))
ints = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(texts, moneys, doubles, times, ints), min_size=1, max_size=40))
def test_staged_text_round_trips_exactly(spark, tmp_path_factory, rows):
    # Random values made up for the test, including quotes, commas and line breaks.
    schema = "s string, m decimal(18,2), d double, t timestamp_ntz, i int"
    df = spark.createDataFrame(rows, schema)
    folder = str(tmp_path_factory.mktemp("csv"))
    write_csv(as_text(df), f"{folder}/out")
    back = read_csv_text(spark, f"{folder}/out")
    typed = back.select(
        "s", X.parse_decimal(F.col("m")).alias("m"), F.col("d").try_cast("double").alias("d"),
        X.parse_timestamp(F.col("t")).alias("t"), X.parse_int(F.col("i")).alias("i"))
    assert sorted(typed.collect(), key=repr) == sorted(df.collect(), key=repr)
