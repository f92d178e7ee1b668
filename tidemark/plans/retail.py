"""The shop's four synced tables: users, orders, order lines and collections.

Source tables: ``shop_users``, ``shop_orders``, ``order_details``, ``products``,
``product_options``, ``product_collection``, ``collections``. Targets, in the
warehouse: ``users``, ``orders``, ``order_details``, ``collections``. Money is
``double`` and times stay typed (``timestamp_ntz``, NULL when missing); the
positional text form is produced on request by ``render_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.functions.columns import (
    decode_gender,
    decode_payment_method,
    null_to_empty,
    null_to_zero,
    timestamp_to_text,
)
from tidemark.operators.lines import enrich_lines
from tidemark.plans.spec import APPEND, UPSERT, TableSpec

Lookup = Callable[[str], DataFrame]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


USERS_SCHEMA = _schema(
    ("user_id", LongType()), ("gender", StringType()), ("partnership", StringType()),
    ("last_login", TimestampNTZType()), ("created", TimestampNTZType()),
    ("last_updated", TimestampNTZType()))

ORDERS_SCHEMA = _schema(
    ("order_id", LongType()), ("user_id", LongType()), ("checkout_id", StringType()),
    ("total_price", DoubleType()), ("discountcode", StringType()),
    ("delivery_price", DoubleType()), ("order_progress_id", IntegerType()),
    ("payment_method", StringType()), ("created", TimestampNTZType()),
    ("updated", TimestampNTZType()))

ORDER_DETAILS_SCHEMA = _schema(
    ("order_detail_id", LongType()), ("order_id", LongType()), ("sku", StringType()),
    ("collection_id", LongType()), ("cost_price", DoubleType()), ("price", DoubleType()),
    ("discount", DoubleType()), ("vat_value", DoubleType()),
    ("created", TimestampNTZType()), ("updated", TimestampNTZType()))

COLLECTIONS_SCHEMA = _schema(
    ("collection_id", LongType()), ("collection_name", StringType()),
    ("created", TimestampNTZType()), ("updated", TimestampNTZType()))


def transform_users(users: DataFrame, lookup: Lookup | None = None) -> DataFrame:
    """Decode gender; keep partnership and the three times."""
    return users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        decode_gender("gender").alias("gender"),
        "partnership", "last_login", "created", "last_updated")


def transform_orders(orders: DataFrame, lookup: Lookup | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Rename and fill: the transaction code gives both ``checkout_id`` and ``payment_method``.

    The columns ``carry`` are passed on behind the others.
    """
    return orders.select(
        "order_id",
        null_to_zero("user_id").cast("bigint").alias("user_id"),
        null_to_empty("VendorTxCode").alias("checkout_id"),
        null_to_zero("total_price").cast("double").alias("total_price"),
        "discountcode",
        null_to_zero("delivery_price").cast("double").alias("delivery_price"),
        null_to_zero("order_progress_id").cast("int").alias("order_progress_id"),
        decode_payment_method("VendorTxCode").alias("payment_method"),
        F.col("added").alias("created"),
        F.col("updated_at").alias("updated"), *carry)


def transform_order_details(lines: DataFrame, lookup: Lookup) -> DataFrame:
    """Enrich the captured lines into the line fact (joins orders and the product lookups)."""
    return enrich_lines(lines, lookup("shop_orders"), lookup("products"),
                        lookup("product_options"), lookup("product_collection"))


def transform_collections(collections: DataFrame, lookup: Lookup | None = None) -> DataFrame:
    """Rename the key and columns; values unchanged."""
    return collections.select(
        F.col("id").alias("collection_id"),
        F.col("name").alias("collection_name"),
        F.col("created_at").alias("created"),
        F.col("updated_at").alias("updated"))


USERS = TableSpec(
    name="users", source="shop_users", source_key="user_id", target_key="user_id",
    schema=USERS_SCHEMA, transform=transform_users,
    source_change="last_updated", target_change="last_updated", load=UPSERT)

ORDERS = TableSpec(
    name="orders", source="shop_orders", source_key="order_id", target_key="order_id",
    schema=ORDERS_SCHEMA, transform=transform_orders,
    source_change="updated_at", target_change="updated", load=UPSERT)

ORDER_DETAILS = TableSpec(
    name="order_details", source="order_details", source_key="order_detail_id",
    target_key="order_detail_id", schema=ORDER_DETAILS_SCHEMA,
    transform=transform_order_details, source_change=None, target_change="updated",
    load=APPEND, lookups=("shop_orders", "products", "product_options", "product_collection"))

COLLECTIONS = TableSpec(
    name="collections", source="collections", source_key="id", target_key="collection_id",
    schema=COLLECTIONS_SCHEMA, transform=transform_collections,
    source_change="updated_at", target_change="updated", load=UPSERT)

# Sync order: users, orders, order lines, collections.
RETAIL_SPECS: tuple[TableSpec, ...] = (USERS, ORDERS, ORDER_DETAILS, COLLECTIONS)

# Warehouse tables an earlier sync left behind, by target name.
WAREHOUSE_TABLES = {"users": "dw_users", "orders": "dw_orders",
                    "order_details": "dw_order_details", "collections": "dw_collections"}


def spec_by_name(name: str) -> TableSpec:
    for s in RETAIL_SPECS:
        if s.name == name:
            return s
    raise KeyError(name)


def render_text(target: DataFrame, schema: StructType) -> DataFrame:
    """The target in positional text form: times as ``yyyy-MM-dd HH:mm:ss``, ``''`` when NULL."""
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, TimestampNTZType):
            cols.append(timestamp_to_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return target.select(*cols)


def with_delivery_method(orders: TableSpec) -> TableSpec:
    """The spec of an orders target that also has each order's delivery method, in its last column."""
    return replace(orders, schema=StructType([*orders.schema.fields, StructField("delivery_method", StringType())]),
                   transform=partial(transform_orders, carry=("delivery_method",)))
