"""Declared schemas of every input and output table.

Sources are always read with these schemas, never inferred, so a column that
changes type upstream fails loudly instead of silently re-typing a fact table.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --- source relations -------------------------------------------------------

SHOP_CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
)

SHOP_PRODUCTS = _struct(
    ("product_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", DecimalType(10, 2)),
)

ORDER_IMAGE_FIELDS = (
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("discount_pct", DecimalType(5, 2)),
    ("order_date", DateType()),
    ("status", StringType()),
)

SHOP_ORDERS = _struct(("order_id", LongType()), *ORDER_IMAGE_FIELDS)

ORDER_CHANGES = _struct(
    ("change_seq", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("order_id", LongType()),
    *ORDER_IMAGE_FIELDS,
)

# --- feed records -----------------------------------------------------------

FEED_POSTS = _struct(
    ("id", LongType()),
    ("userId", LongType()),
    ("title", StringType()),
    ("body", StringType()),
    ("fetched_at", TimestampNTZType()),
)

GEO = _struct(("lat", StringType()), ("lng", StringType()))
ADDRESS = _struct(
    ("street", StringType()),
    ("suite", StringType()),
    ("city", StringType()),
    ("zipcode", StringType()),
    ("geo", GEO),
)
COMPANY = _struct(("name", StringType()), ("catchPhrase", StringType()), ("bs", StringType()))

FEED_USERS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("username", StringType()),
    ("email", StringType()),
    ("address", ADDRESS),
    ("phone", StringType()),
    ("website", StringType()),
    ("company", COMPANY),
    ("fetched_at", TimestampNTZType()),
)

FEED_PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("endpoint", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("content_type", StringType()),
    ("body", StringType()),
)

SOURCES = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_changes": ORDER_CHANGES,
    "feed_posts": FEED_POSTS,
    "feed_users": FEED_USERS,
    "feed_payloads": FEED_PAYLOADS,
}

# --- published tables -------------------------------------------------------

ORDER_DETAIL = _struct(
    ("order_id", LongType()),
    ("customer", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("product", StringType()),
    ("category", StringType()),
    ("quantity", LongType()),
    ("price", DoubleType()),
    ("discount_pct", DoubleType()),
    ("order_date", StringType()),
    ("status", StringType()),
)

ORDERS_CLEAN = _struct(
    ("order_id", LongType()),
    ("customer", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("product", StringType()),
    ("category", StringType()),
    ("quantity", LongType()),
    ("price", DoubleType()),
    ("discount_pct", DoubleType()),
    ("order_date", TimestampNTZType()),
    ("status", StringType()),
    ("subtotal", DoubleType()),
    ("discount_value", DoubleType()),
    ("total", DoubleType()),
    ("segment", StringType()),
    ("month", LongType()),
    ("quarter", LongType()),
    ("processed_at", TimestampNTZType()),
)

SUMMARY_BY_CATEGORY = _struct(
    ("category", StringType()),
    ("total_orders", LongType()),
    ("revenue", DoubleType()),
    ("avg_ticket", DoubleType()),
)

SUMMARY_BY_CITY = _struct(
    ("city", StringType()),
    ("total_orders", LongType()),
    ("revenue", DoubleType()),
)

SEEDED_ORDERS = _struct(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("producto", StringType()),
    ("categoria", StringType()),
    ("cantidad", LongType()),
    ("precio_unitario", DoubleType()),
    ("descuento_pct", LongType()),
    ("total", DoubleType()),
    ("estado", StringType()),
    ("ciudad", StringType()),
)

PEDIDOS = StructType(
    SEEDED_ORDERS.fields
    + [StructField("nombre", StringType(), True), StructField("email", StringType(), True)]
)

PEDIDOS_FULL = StructType(PEDIDOS.fields + [StructField("processed_at", StringType(), True)])

CHECK_RESULT = StructType(
    [
        StructField("check", StringType(), True),
        StructField("observed", LongType(), True),
        StructField("passed", BooleanType(), True),
    ]
)
