"""The four shop mappings: target schemas in load order, keys and change columns."""

from tidemark.plans import retail


def ddl(schema):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def test_target_schemas_in_positional_order():
    assert ddl(retail.USERS_SCHEMA) == (
        "user_id bigint, gender string, partnership string, last_login timestamp_ntz, "
        "created timestamp_ntz, last_updated timestamp_ntz")
    assert ddl(retail.ORDERS_SCHEMA) == (
        "order_id bigint, user_id bigint, checkout_id string, total_price double, "
        "discountcode string, delivery_price double, order_progress_id int, "
        "payment_method string, created timestamp_ntz, updated timestamp_ntz")
    assert ddl(retail.ORDER_DETAILS_SCHEMA) == (
        "order_detail_id bigint, order_id bigint, sku string, collection_id bigint, "
        "cost_price double, price double, discount double, vat_value double, "
        "created timestamp_ntz, updated timestamp_ntz")
    assert ddl(retail.COLLECTIONS_SCHEMA) == (
        "collection_id bigint, collection_name string, created timestamp_ntz, "
        "updated timestamp_ntz")


def test_keys_change_columns_and_load_kinds():
    got = [(s.name, s.source, s.source_key, s.target_key, s.source_change, s.target_change, s.load)
           for s in retail.RETAIL_SPECS]
    assert got == [
        ("users", "shop_users", "user_id", "user_id", "last_updated", "last_updated", "upsert"),
        ("orders", "shop_orders", "order_id", "order_id", "updated_at", "updated", "upsert"),
        ("order_details", "order_details", "order_detail_id", "order_detail_id", None,
         "updated", "append"),
        ("collections", "collections", "id", "collection_id", "updated_at", "updated", "upsert"),
    ]


def test_transforms_produce_the_target_schema(spark):
    users = spark.createDataFrame([], "user_id long, gender string, partnership string, "
                                      "last_login timestamp_ntz, created timestamp_ntz, "
                                      "last_updated timestamp_ntz")
    assert ddl(retail.transform_users(users).schema) == ddl(retail.USERS_SCHEMA)
    coll = spark.createDataFrame([], "id long, name string, created_at timestamp_ntz, "
                                     "updated_at timestamp_ntz")
    assert ddl(retail.transform_collections(coll).schema) == ddl(retail.COLLECTIONS_SCHEMA)
