"""The film-rental shop as a sales star: one fact row per payment, and four dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators import quality

#: Each dimension's key, which is also its reference in the fact.
KEYS = {"date": "date_key", "customer": "customer_id", "film": "film_id", "store": "store_id"}


def date_key(c: str) -> Column:
    """The day as an integer yyyyMMdd."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def fact_sales(payments: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments with the film and store of the copy they were made for.

    Both are NULL where the rental or the copy is missing, so the amounts always add up to those
    of all payments. A payment delivered more than once counts once.
    """
    lent = rentals.select("rental_id", "inventory_id")
    copies = inventory.select("inventory_id", "film_id", "store_id")
    paid = payments.dropDuplicates(["payment_id"]).select(
        "payment_id", date_key("payment_date").alias("date_key"), "customer_id", "rental_id", "amount")
    return paid.join(lent, "rental_id", "left").join(copies, "inventory_id", "left").select(
        "payment_id", "date_key", "customer_id", "film_id", "store_id", "amount")


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per day with a payment."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    days = fact.select("date_key").where("date_key IS NOT NULL").distinct().withColumn("day", day)
    return days.select("date_key", "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
                       F.month("day").alias("month"), F.dayofmonth("day").alias("day_of_month"),
                       F.weekday("day").alias("days_after_monday"))


def dim_customer(patrons: DataFrame) -> DataFrame:
    return patrons.select("customer_id", "first_name", "last_name", "email", "city", "country", "activebool", "create_date")


def dim_film(films: DataFrame) -> DataFrame:
    return films.select("film_id", "title", "release_year", "rating", "length", "category_name", "rental_rate")


def dim_store(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "manager_first_name", "manager_last_name", "city", "country")


def check_tables(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Checks that must pass: every table has rows and no key repeats."""
    tables = {"sales": (fact, "payment_id")} | {name: (df, KEYS[name]) for name, df in dimensions.items()}
    return quality.union_reports([quality.check_keyed_table(df, name, [key]) for name, (df, key) in tables.items()])


def report_orphans(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per dimension that name a row it doesn't have. They stay in the fact."""
    return quality.union_reports([
        quality.check_foreign_key(fact, KEYS[name], df, KEYS[name], "sales", f"{name}_known") for name, df in dimensions.items()])
