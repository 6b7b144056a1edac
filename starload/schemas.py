"""Column lists, types and business keys of every table the load touches."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source columns of each input (what a delivered file carries), in order.
ORDER_FIELDS = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
]
ITEM_FIELDS = [
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
]
# Raw customer zips arrive as text; cleaning parses them to integers.
CUSTOMER_RAW_FIELDS = [
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
]
CUSTOMER_FIELDS = [
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.IntegerType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
]
PRODUCT_FIELDS = [
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_name_lenght", T.IntegerType()),
    ("product_description_lenght", T.IntegerType()),
    ("product_photos_qty", T.IntegerType()),
    ("product_weight_g", T.DoubleType()),
    ("product_length_cm", T.DoubleType()),
    ("product_height_cm", T.DoubleType()),
    ("product_width_cm", T.DoubleType()),
]

LANDING_ORDERS = [("load_batch", T.IntegerType()), ("ingested_at", TS)]
LANDING_ITEMS = LANDING_ORDERS
LANDING_CUSTOMERS = [("load_batch", T.IntegerType())]
LANDING_PRODUCTS = LANDING_CUSTOMERS


def names(fields: list[tuple[str, T.DataType]]) -> list[str]:
    return [n for n, _ in fields]


ORDER_COLS = names(ORDER_FIELDS)
ITEM_COLS = names(ITEM_FIELDS)
CUSTOMER_COLS = names(CUSTOMER_FIELDS)
PRODUCT_COLS = names(PRODUCT_FIELDS)


class InputTable:
    """One delivered input: its stored name, source columns, landing columns and key."""

    def __init__(self, name, raw_name, fields, landing, key):
        self.name = name
        self.raw_name = raw_name
        self.fields = fields
        self.landing = landing
        self.key = key

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def landing_columns(self) -> list[str]:
        return names(self.landing)

    @property
    def schema(self) -> T.StructType:
        return struct(self.fields + self.landing)


ORDERS = InputTable("shop_orders", "orders_raw", ORDER_FIELDS, LANDING_ORDERS, ["order_id"])
ITEMS = InputTable(
    "order_items", "order_items_raw", ITEM_FIELDS, LANDING_ITEMS, ["order_id", "order_item_id"]
)
CUSTOMERS = InputTable(
    "shop_customers", "customers_raw", CUSTOMER_RAW_FIELDS, LANDING_CUSTOMERS, ["customer_id"]
)
PRODUCTS = InputTable(
    "shop_products", "products_raw", PRODUCT_FIELDS, LANDING_PRODUCTS, ["product_id"]
)
INPUTS = [ORDERS, ITEMS, CUSTOMERS, PRODUCTS]

# The wide order-item fact: order columns, item columns without order_id,
# customer attributes, product attributes, then the total.
WIDE_FIELDS = (
    ORDER_FIELDS
    + ITEM_FIELDS[1:]
    + CUSTOMER_FIELDS[1:]
    + PRODUCT_FIELDS[1:]
    + [("total_price", MONEY)]
)
WIDE_COLS = names(WIDE_FIELDS)
WIDE_SCHEMA = struct(WIDE_FIELDS)
FACT_KEY = ["order_id", "order_item_id"]

# Landing columns that travel with each wide row (used to pick the latest
# delivery of an order item in the clean layer).
WIDE_LANDING = ["_item_batch", "_item_ingested", "_order_batch", "_order_ingested",
                "_customer_batch", "_product_batch"]

CLEAN_LAYER_FIELDS = [("_id", T.StringType())] + WIDE_FIELDS
CLEAN_LAYER_SCHEMA = struct(CLEAN_LAYER_FIELDS)

STAGING_SCHEMA = struct([(n, T.StringType()) for n in WIDE_COLS])

DIM_CUSTOMER_FIELDS = CUSTOMER_FIELDS
DIM_CUSTOMER_SCHEMA = struct(DIM_CUSTOMER_FIELDS)
DIM_PRODUCT_FIELDS = [
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_weight_g", T.IntegerType()),
    ("product_length_cm", T.IntegerType()),
    ("product_height_cm", T.IntegerType()),
    ("product_width_cm", T.IntegerType()),
]
DIM_PRODUCT_SCHEMA = struct(DIM_PRODUCT_FIELDS)
FACT_FIELDS = [
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("total_price", MONEY),
]
FACT_COLS = names(FACT_FIELDS)
FACT_SCHEMA = struct(FACT_FIELDS)
PRODUCT_SIZE_COLS = ["product_weight_g", "product_length_cm", "product_height_cm",
                     "product_width_cm"]
