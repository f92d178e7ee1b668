"""The order-line fact: lines enriched with SKU, collection, cost, discount share and VAT.

A line joins four lookups, all inner: its order (``order_id``), its product
(``product_id = products.id``, with a collection), the product option
(``(product_id, option_id) = (product_options.product_id, product_options.id)``)
and the cost row (``(collection_id, sku)``). Repeated cost rows repeat the line.

Inner joins are associative, so the three product-side lookups are joined
among themselves first into one small table keyed by ``(product_id,
option_id)``. That table is broadcast when its size is proven small, so the
lines - the largest table, with one best-selling product on a large share of
them - never shuffle on the product key and a hot product cannot unbalance a
task. Only the join with orders shuffles, on ``order_id``, where AQE splits a
skewed key (or, when the orders' measured size is small, AQE turns the join
into a broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import allocate_discount, empty_time, extract_vat, null_to_zero
from tidemark.operators.load import DEFAULT_BROADCAST_ROWS, join_lookup

LINE_FACT_COLUMNS = ["order_detail_id", "order_id", "sku", "collection_id", "cost_price",
                     "price", "discount", "vat_value", "created", "updated"]
OPTION_KEY = ["product_id", "option_id"]


def line_columns(lines: DataFrame) -> DataFrame:
    return lines.select("order_detail_id", "order_id", "product_id", "option_id", "price")


def order_columns(orders: DataFrame) -> DataFrame:
    """The order values a line needs, renamed so they cannot clash with line columns."""
    return orders.select(
        "order_id",
        F.col("total_price").alias("order_total"),
        F.col("discount").alias("order_discount"),
        F.col("vat").alias("order_vat"),
        F.col("added").alias("order_added"),
    )


def product_collections(products: DataFrame) -> DataFrame:
    """Products with a collection: ``(product_id, collection_id)``."""
    return (products.where(F.col("collection_id").isNotNull())
            .select(F.col("id").alias("product_id"), "collection_id"))


def option_skus(options: DataFrame) -> DataFrame:
    """``(product_id, option_id, sku)``: both parts of the key are needed, option numbers repeat."""
    return options.select("product_id", F.col("id").alias("option_id"), "sku")


def product_lookup(products: DataFrame, options: DataFrame, costs: DataFrame) -> DataFrame:
    """``(product_id, option_id) -> (collection_id, sku, cost_price)``, one row per cost row."""
    return (product_collections(products)
            .join(option_skus(options), "product_id")
            .join(costs.select("collection_id", "sku", "cost_price"), ["collection_id", "sku"]))


def lookup_multiplicity(products: DataFrame, options: DataFrame, costs: DataFrame) -> DataFrame:
    """``(product_id, option_id, copies)``: how many fact rows one line of that product option yields."""
    return (product_lookup(products, options, costs)
            .groupBy("product_id", "option_id")
            .agg(F.count(F.lit(1)).alias("copies")))


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line whose order exists, with the order's total, discount, VAT rate and placing time."""
    o = orders.select("order_id", "total_price", "discount", "vat", "added")
    return line_columns(lines).join(o, "order_id").select(
        "order_detail_id", "order_id", "product_id", "option_id", "price",
        "total_price", "discount", "vat", "added")


def _existing_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order exists. Orders grow with the data, so Spark decides how to join them."""
    return lines.join(orders.select("order_id"), "order_id", "left_semi")


def lines_with_products(lines: DataFrame, orders: DataFrame, products: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines of existing orders whose product exists and has a collection."""
    return (join_lookup(_existing_orders(line_columns(lines), orders), product_collections(products),
                        ["product_id"], max_broadcast_rows=max_broadcast_rows)
            .select("order_detail_id", "product_id", "option_id", "collection_id"))


def lines_with_options(lines: DataFrame, orders: DataFrame, products: DataFrame,
                       options: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """As ``lines_with_products``, then the SKU by product and option number together."""
    skus = product_collections(products).join(option_skus(options), "product_id")
    return (join_lookup(_existing_orders(line_columns(lines), orders), skus, OPTION_KEY,
                        max_broadcast_rows=max_broadcast_rows)
            .select("order_detail_id", "collection_id", "sku"))


def lines_with_costs(lines: DataFrame, orders: DataFrame, products: DataFrame,
                     options: DataFrame, costs: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """As ``lines_with_options``, then the cost rows by ``(collection_id, sku)``; NULL cost gives 0."""
    return (join_lookup(_existing_orders(line_columns(lines), orders), product_lookup(products, options, costs),
                        OPTION_KEY, max_broadcast_rows=max_broadcast_rows)
            .select("order_detail_id", "collection_id", "sku",
                    null_to_zero("cost_price").cast("double").alias("cost_price")))


def enrich_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                 options: DataFrame, costs: DataFrame,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The line fact in target column order.

    The product lookup is broadcast when its size is proven under
    ``max_broadcast_rows``; otherwise the hot product options (found on a
    sample of the lines) are joined map-side and only the rest shuffles.

    ``cost_price`` and ``price`` give 0 for NULL; ``discount`` is the line's
    share of the order discount (NULL where the order total is 0 or NULL);
    ``vat_value`` the tax contained in the price; ``created`` the order's
    placing time; ``updated`` always NULL.
    """
    joined = (join_lookup(line_columns(lines), product_lookup(products, options, costs), OPTION_KEY,
                          max_broadcast_rows=max_broadcast_rows)
              .join(order_columns(orders), "order_id"))
    return joined.select(
        "order_detail_id",
        "order_id",
        "sku",
        "collection_id",
        null_to_zero("cost_price").cast("double").alias("cost_price"),
        null_to_zero("price").cast("double").alias("price"),
        allocate_discount("price", "order_total", "order_discount").alias("discount"),
        extract_vat("price", "order_vat").alias("vat_value"),
        F.col("order_added").alias("created"),
        empty_time().alias("updated"),
    )


def multiplied_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                     options: DataFrame, costs: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines the fact repeats because lookup rows repeat: ``(order_detail_id, copies >= 2)``.

    The copies of a line are the cost rows of its product option, so they are
    counted on the small lookup instead of expanding and regrouping the lines.
    """
    mult = lookup_multiplicity(products, options, costs).where(F.col("copies") >= 2)
    return (join_lookup(_existing_orders(line_columns(lines), orders), mult, OPTION_KEY,
                        max_broadcast_rows=max_broadcast_rows)
            .select("order_detail_id", F.col("copies").cast("bigint")))


def failing_lookups(products: DataFrame, options: DataFrame, costs: DataFrame) -> DataFrame:
    """The first lookup that fails for the lines of each product, one row per product.

    ``(product_id, otherwise, by_option)``: ``by_option`` has the answer for each option number
    that the product has, '' if no lookup fails, and ``otherwise`` the one for all other lines.
    """
    known = products.select(F.col("id").alias("product_id"), "collection_id")
    priced = costs.select("collection_id", "sku").dropna().distinct().withColumn("has_cost", F.lit(True))
    by_option = (product_collections(products).join(option_skus(options).dropna(subset=["option_id"]), "product_id")
                 .join(priced, ["collection_id", "sku"], "left")
                 .groupBy("product_id", "option_id").agg(F.max("has_cost").alias("has_cost"))
                 .groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct(
                     "option_id", F.when(F.col("has_cost"), "").otherwise("no_cost")))).alias("by_option")))
    return known.join(by_option, "product_id", "left").select(
        "product_id", F.when(F.col("collection_id").isNull(), "no_collection").otherwise("no_option")
        .alias("otherwise"), "by_option")


def unmatched_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                    options: DataFrame, costs: DataFrame,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines that yield no fact row, with the first lookup that fails.

    Checks in order: ``no_order``, ``no_product``, ``no_collection``, ``no_option``,
    ``no_cost``. All but the first are settled on the product tables, so a line looks
    up its product once, and a hot product does not gather in one task.
    """
    checked = join_lookup(line_columns(lines), failing_lookups(products, options, costs), ["product_id"], "left",
                          max_broadcast_rows)
    checked = checked.join(orders.select("order_id", F.lit(True).alias("has_order")), "order_id", "left")
    reason = (F.when(F.col("has_order").isNull(), "no_order")
              .when(F.col("otherwise").isNull(), "no_product")
              .otherwise(F.coalesce(F.col("by_option")[F.col("option_id")], "otherwise")))
    return checked.select("order_detail_id", reason.alias("reason")).where("reason != ''")


def invalid_discount_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                           options: DataFrame, costs: DataFrame,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Fact lines whose order has a positive discount but a zero or NULL total.

    One row per line (repeats in the fact collapse): ``order_detail_id,
    order_id, price, discount`` with the raw price and the order's discount.
    """
    has_fact = lookup_multiplicity(products, options, costs).select(*OPTION_KEY)
    bad = (orders.where((F.col("discount") > 0)
                        & (F.col("total_price").isNull() | (F.col("total_price") == 0)))
           .select("order_id", "discount"))
    return (join_lookup(line_columns(lines), has_fact, OPTION_KEY, "left_semi", max_broadcast_rows)
            .join(bad, "order_id")
            .select("order_detail_id", "order_id", "price", "discount"))


def discount_allocation_gap(lines: DataFrame, orders: DataFrame, products: DataFrame,
                            options: DataFrame, costs: DataFrame,
                            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per discounted order: its discount, the sum of its fact lines' shares, and the gap.

    Line prices (times their fact copies) are summed per order before the join
    with orders, so the shuffle carries one partial sum per order and task and a
    hot order cannot overload one task; the share ``price / total * discount``
    is then applied to the order's sum.
    """
    per_order = (join_lookup(line_columns(lines), lookup_multiplicity(products, options, costs), OPTION_KEY,
                             max_broadcast_rows=max_broadcast_rows)
                 .groupBy("order_id")
                 .agg(F.sum(null_to_zero("price").cast("double") * F.col("copies"))
                      .alias("line_prices")))
    discounted = (orders.where((F.col("discount") > 0) & F.col("total_price").isNotNull()
                               & (F.col("total_price") != 0))
                  .select("order_id", "discount", "total_price"))
    return (per_order.join(discounted, "order_id")
            .select("order_id", "discount",
                    (F.col("line_prices") / F.col("total_price") * F.col("discount"))
                    .alias("allocated"))
            .withColumn("gap", F.col("discount") - F.col("allocated")))
