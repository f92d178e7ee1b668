"""Reports over warehouse targets that earlier loads filled with repeated rows.

Repeated rows are collapsed first, by an aggregation with a partial step in each task, so
that neither copies nor a key with very many of them gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW = "__tidemark_row"
_VERSIONS = "__tidemark_versions"


def month_of(time: str) -> Column:
    """The first day of the time's calendar month."""
    return F.trunc(F.col(time).cast("date"), "month")


def split_by_agreement(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row for each key whose rows are all equal, and all rows of the other keys.

    NULL equals NULL; rows without a key are among the others.
    """
    versions = (rows.where(F.col(key).isNotNull()).distinct()
                .groupBy(key).agg(F.count(F.lit(1)).alias(_VERSIONS), F.max(F.struct(*rows.columns)).alias(_ROW)))
    agreed = versions.where(F.col(_VERSIONS) == 1).select(f"{_ROW}.*")
    unclear = versions.where(F.col(_VERSIONS) > 1).select(key)
    return agreed, rows.join(unclear, key, "left_semi").unionByName(rows.where(F.col(key).isNull()))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Lines, sales, discount, VAT and cost by collection and month; missing amounts count as 0."""
    def total(column: str) -> Column:
        return F.sum(F.coalesce(F.col(column), F.lit(0.0)))

    return (lines.groupBy("collection_id", month_of("created").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), total("price").alias("sales"),
                 total("discount").alias("discount"), total("vat_value").alias("vat"),
                 total("cost_price").alias("cost")))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order and the months from then to a later order.

    Orders without a time or a known customer (0 stands for unknown) do not count.
    """
    active = (orders.where("user_id != 0 and created is not null")
              .select("user_id", month_of("created").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (active.withColumn("cohort_month", cohort)
            .groupBy("cohort_month", since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers")))


def outdated_run_folders(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Staged run folders whose files are all older than their table's last published version."""
    last = versions.groupBy("table_name").agg(F.max("published_at").alias("last_published"))
    return (files.groupBy("table_name", "run_id")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("size_bytes"),
                 F.max("written_at").alias("last_written"))
            .join(last, "table_name").where("last_written < last_published").drop("last_published"))


def current_rows(rows: DataFrame, key: str, time: str) -> tuple[DataFrame, DataFrame]:
    """The latest row of each key, and the keys whose latest rows differ from each other.

    A NULL time is the earliest. Rows without a key are left out.
    """
    times = (rows.where(F.col(key).isNotNull()).distinct()
             .groupBy(key, time).agg(F.count(F.lit(1)).alias(_VERSIONS), F.max(F.struct(*rows.columns)).alias(_ROW)))
    latest = times.groupBy(key).agg(F.max(F.struct(time, _VERSIONS, _ROW)).alias(_ROW))
    versions = F.col(_ROW)[_VERSIONS]
    return (latest.where(versions == 1).select(f"{_ROW}.{_ROW}.*"), latest.where(versions > 1).select(key))


def partner_sales(orders: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders, customers and sales by the customer's partner programme and month, and the orders left out.

    Orders are left out whose latest rows, or those of their customer, contradict each other.
    Orders of unknown customers (0 or NULL) belong to no programme.
    """
    sold, unclear = current_rows(orders.select("order_id", "updated", "user_id", "total_price", "created"),
                                 "order_id", "updated")
    partners, unclear_users = current_rows(users.select("user_id", "last_updated", "partnership"),
                                           "user_id", "last_updated")
    known = partners.select("user_id", "partnership", F.lit(False).alias("unclear")).unionByName(
        unclear_users.select("user_id", F.lit(None).cast("string").alias("partnership"), F.lit(True).alias("unclear")))
    customer = F.when(F.col("user_id") != 0, F.col("user_id"))
    sold = sold.select("order_id", customer.alias("user_id"), "total_price", "created").join(known, "user_id", "left")
    left_out = sold.where("unclear").select("order_id").unionByName(unclear)
    # by customer first, so that customers are counted without gathering a programme's orders
    report = (sold.where("unclear is null or not unclear")
              .groupBy("partnership", month_of("created").alias("month"), "user_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("total_price", F.lit(0.0))).alias("sales"))
              .groupBy("partnership", "month")
              .agg(F.sum("orders").alias("orders"), F.count("user_id").alias("customers"), F.sum("sales").alias("sales")))
    return report, orders.join(left_out, "order_id", "left_semi")


def bought_together(lines: DataFrame) -> DataFrame:
    """How many orders hold two collections together, and how many times as often as by chance (``lift``).

    Orders with the same collections are counted before pairs are made of them.
    """
    baskets = (lines.where("order_id is not null and collection_id is not null")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("collection_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    alone = baskets.select(F.explode("basket").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("n"))
    pairs = (baskets.where(F.size("basket") > 1)
             .select("n", "basket", F.posexplode("basket").alias("place", "collection_a"))
             .select("n", "collection_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket")))
                     .alias("collection_b"))
             .groupBy("collection_a", "collection_b").agg(F.sum("n").alias("orders")))
    total = baskets.agg(F.sum("n")).first()[0] or 0
    return (pairs.join(alone.select(F.col("id").alias("collection_a"), F.col("n").alias("orders_a")), "collection_a")
            .join(alone.select(F.col("id").alias("collection_b"), F.col("n").alias("orders_b")), "collection_b")
            .select("collection_a", "collection_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))
