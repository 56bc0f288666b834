"""What comes back of the orders sold: return rates and returns still due.

Sales and returns are two large feeds that both hold repeated rows, so each
is reduced on its own before they meet.  Everything about an order is brought
together by order_id once, and neither reduction nor join moves it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import load, use_utc

ORDER_FIELDS = ["dt", "country", "amount"]


def week_of(time: str | Column) -> Column:
    """Monday of a time's UTC week."""
    return F.to_date(F.date_trunc("week", time))


def single_orders(sales: DataFrame) -> DataFrame:
    """One row per order_id with a date: the first of its rows by date,
    country and amount, nulls last.  country is in upper case without
    surrounding spaces."""
    nulls_last = [part for name in ORDER_FIELDS for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    first = sales.repartition("order_id").groupBy("order_id").agg(F.min(F.struct(*nulls_last)).alias("first"))
    orders = first.select("order_id", *[F.col(f"first.{name}").alias(name) for name in ORDER_FIELDS])
    return orders.where("dt is not null").withColumns({
        "country": F.upper(F.trim("country")), "amount": F.coalesce("amount", F.lit(0.0)), "sale_week": week_of("dt")})


def single_returns(returns: DataFrame) -> DataFrame:
    """The returns, repeated rows counted once."""
    rows = returns.select("order_id", *ORDER_FIELDS).repartition("order_id").distinct()
    return rows.withColumn("amount", F.coalesce("amount", F.lit(0.0)))


def return_rates(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders, returned orders and their amounts per week of sale and country.

    A return counts for its order's week and country, whatever its own are;
    returns of unknown orders are left out.
    """
    returned = single_returns(returns).groupBy("order_id").agg(F.sum("amount").alias("returned"))
    per_order = single_orders(sales).join(returned, "order_id", "left")
    return per_order.groupBy("sale_week", "country").agg(
        F.count("*").alias("orders"), F.count("returned").alias("returned_orders"), F.sum("amount").alias("sold_amount"),
        F.coalesce(F.sum("returned"), F.lit(0.0)).alias("returned_amount"),
        (F.count("returned") / F.count("*")).alias("return_rate"))


def due_returns(sales: DataFrame, returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Amount sold, returned so far and still expected back per week of sale
    and country, as known at the start of ``as_of``, a Monday.

    The share of a week's sales that comes back in the a-th week after it is
    taken from all weeks old enough to show it.  A week is due the shares of
    the ages it has yet to reach, up to the age of the oldest week.
    """
    now = F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc))
    weeks_between = lambda start, end: F.floor(F.datediff(end, start) / 7).cast("int")
    orders = single_orders(sales).where(F.col("dt") < now)
    back = single_returns(returns).where(F.col("dt") < now).select(
        "order_id", week_of("dt").alias("return_week"), F.col("amount").alias("returned"))
    age = F.greatest(weeks_between("sale_week", "return_week"), F.lit(0))
    # By week, country and age of return from here on: a table of the calendar's size, kept as it is read three times.
    sold = orders.groupBy("sale_week", "country").agg(F.sum("amount").alias("sold"))
    came = orders.join(back, "order_id").groupBy("sale_week", "country", age.alias("age")).agg(F.sum("returned").alias("returned"))
    table = sold.select("*", F.lit(None).cast("int").alias("age"), F.lit(0.0).alias("returned")).unionByName(
        came.withColumn("sold", F.lit(0.0))).checkpoint()

    weeks = table.groupBy(weeks_between("sale_week", F.lit(as_of)).alias("week_age")).agg(F.sum("sold").alias("sold"))
    weeks = weeks.withColumn("week_age", F.col("week_age") - 1)
    at_age = table.where("age is not null").groupBy("age").agg(F.sum("returned").alias("returned"))
    ages = weeks.agg(F.max("week_age").alias("oldest")).where("oldest is not null").select(F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    # A row per week of the calendar: one small ordered window.
    old_enough = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    shares = (ages.join(weeks.withColumnRenamed("week_age", "age"), "age", "left").join(at_age, "age", "left")
              .withColumn("base", F.sum(F.coalesce("sold", F.lit(0.0))).over(old_enough))
              .withColumn("rate", F.when(F.col("base") != 0, F.coalesce("returned", F.lit(0.0)) / F.col("base")).otherwise(0.0))
              .select(F.col("age").alias("week_age"), F.coalesce(F.sum("rate").over(later), F.lit(0.0)).alias("due_share")))

    found = table.groupBy("sale_week", "country").agg(F.sum("sold").alias("sold_amount"), F.sum("returned").alias("returned_amount"))
    aged = found.withColumn("week_age", weeks_between("sale_week", F.lit(as_of)) - 1)
    return aged.join(shares, "week_age").select("sale_week", "country", "sold_amount", "returned_amount",
                                                (F.col("sold_amount") * F.col("due_share")).alias("due_amount"))


def _sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return load(spark, tables_dir, "sold_orders"), load(spark, tables_dir, "returned_orders")


def sales_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders and of sales value that came back, per week and country."""
    return return_rates(*_sources(spark, tables_dir))


RESERVE_DATE = dt.date(2025, 9, 15)


def returns_still_due(spark: SparkSession, tables_dir: str, as_of: dt.date = RESERVE_DATE) -> DataFrame:
    """Money to set aside at ``as_of`` for returns of recent sales."""
    return due_returns(*_sources(spark, tables_dir), as_of)
