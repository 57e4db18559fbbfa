"""Film-rental jobs over the raw rental tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import quality
from starloom.operators.keys import continue_sequence
from starloom.operators import layout
from starloom.plans import occupancy, rental, rental_star
from starloom.session import prepare, scratch_path
from starloom.sinks.files import load_replace, read_current
from starloom.sources.tables import Tables


def _t(spark: SparkSession, d: str) -> Tables:
    prepare(spark)
    return Tables(spark, d)


def inventory_in_stock(spark, d):
    """Whether each inventory copy is on the shelf (no open rental)."""
    t = _t(spark, d)
    return rental.inventory_in_stock(t.inventory, t.rentals)


def film_in_stock(spark, d):
    """Inventory copies on the shelf, with their film and store."""
    t = _t(spark, d)
    return rental.film_in_stock(t.inventory, t.rentals)


def film_not_in_stock(spark, d):
    """Inventory copies rented out, with their film and store."""
    t = _t(spark, d)
    return rental.film_not_in_stock(t.inventory, t.rentals)


def film_stock_counts(spark, d):
    """Copies held, on the shelf and out per film and store, with the film title."""
    t = _t(spark, d)
    return rental.film_stock_counts(t.inventory, t.rentals, t.films)


def inventory_held_by(spark, d):
    """The customer on each rented-out copy's open rental."""
    t = _t(spark, d)
    return rental.inventory_held_by(t.rentals)


def customer_balance(spark, d, effective: datetime = datetime(2024, 6, 30, 23, 59, 59)):
    """Each customer's balance at an effective date: fees plus late days minus payments."""
    t = _t(spark, d)
    return rental.customer_balance(t.patrons, t.rentals, t.inventory, t.films, t.payments, effective)


def customer_rental_activity(spark, d):
    """Per customer and rental month: rentals, distinct films, late returns, money paid."""
    t = _t(spark, d)
    return rental.customer_rental_activity(t.rentals, t.inventory, t.films, t.payments)


def monthly_store_revenue(spark, d):
    """Payment revenue and count per store and month, with the change from the month before."""
    t = _t(spark, d)
    return rental.monthly_store_revenue(t.payments, t.rentals, t.inventory)


def overdue_rentals(spark, d, as_of: datetime = datetime(2024, 12, 31)):
    """Rentals out at a date for longer than their film allows, with customer and film."""
    t = _t(spark, d)
    return rental.overdue_rentals(t.rentals, t.inventory, t.films, t.patrons, as_of)


def rewards_report(spark, d, as_of: datetime = datetime(2024, 6, 15), min_purchases: int = 3, min_amount=Decimal("10.00")):
    """Customers whose payment count and total both exceed thresholds in the month three months back."""
    t = _t(spark, d)
    return rental.rewards_report(t.patrons, t.payments, as_of, min_purchases, min_amount)


def report_actor_films(spark, d):
    """Per actor, their films grouped by category as one text line."""
    t = _t(spark, d)
    return rental.report_actor_films(t.actors, t.film_actors, t.films)


def report_customers(spark, d):
    """Customer list with a flattened address and an active flag."""
    return rental.report_customers(_t(spark, d).patrons)


def report_films(spark, d):
    """Films that have a category and a cast, with price and the cast's names."""
    t = _t(spark, d)
    return rental.report_films(t.films, t.film_actors, t.actors)


def report_films_capitalized(spark, d):
    """As report_films, with actor names capitalized and run together."""
    t = _t(spark, d)
    return rental.report_films_capitalized(t.films, t.film_actors, t.actors)


def report_sales_by_category(spark, d):
    """Total payments per film category, largest first."""
    t = _t(spark, d)
    return rental.report_sales_by_category(t.payments, t.rentals, t.inventory, t.films)


def report_sales_by_store(spark, d):
    """Total payments per store holding the rented copy, with location label and manager."""
    t = _t(spark, d)
    return rental.report_sales_by_store(t.payments, t.rentals, t.inventory, t.stores)


def report_staff(spark, d):
    """Store managers with the store's flattened address."""
    return rental.report_staff(_t(spark, d).stores)


def sales_subtotals(spark, d):
    """Rental revenue by month and customer's city with all subtotals up to the grand total."""
    t = _t(spark, d)
    return rental.sales_subtotals(t.payments, t.patrons)


def film_peak_demand(spark, d):
    """The most copies of each film ever out at the same time, per store."""
    t = _t(spark, d)
    return occupancy.film_peak_demand(t.inventory, t.rentals)


def rental_star_load(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Scheduled load of the sales star: the fact, its four dimensions and a report of all checks.

    Every table is replaced, so a rerun over the same tables changes nothing. The run fails, after
    the report is written, when a table is empty or a key repeats. Sales that name an unknown
    customer, film or store are reported and kept. Returns the fact.
    """
    t = _t(spark, d)
    out = out or scratch_path(spark, "rental-star")
    load_replace(rental_star.fact_sales(t.payments, t.rentals, t.inventory), f"{out}/sales")
    fact = read_current(spark, f"{out}/sales")
    made = {
        "date": rental_star.dim_date(fact),
        "customer": rental_star.dim_customer(t.patrons),
        "film": rental_star.dim_film(t.films),
        "store": rental_star.dim_store(t.stores),
    }
    for name, rows in made.items():
        load_replace(rows, f"{out}/{name}")
    dimensions = {name: read_current(spark, f"{out}/{name}") for name in made}
    load_replace(rental_star.report_orphans(fact, dimensions), f"{out}/orphans")
    load_replace(rental_star.check_tables(fact, dimensions), f"{out}/checks")
    quality.raise_on_failure(read_current(spark, f"{out}/checks"))
    return fact


def search_films(films: DataFrame, phrases: DataFrame, out: str) -> DataFrame:
    """Store the search terms of ``films`` at ``out`` and answer ``phrases`` from them."""
    load_replace(rental.film_search_terms(films), out)
    return rental.search_phrases(read_current(films.sparkSession, out), phrases)


def film_search_terms(spark, d):
    """Search terms with word positions from film titles and descriptions."""
    return rental.film_search_terms(_t(spark, d).films)


def check_domain(spark, d):
    """Declared value domains of films: rating, release year, title width, rental duration."""
    return quality.check_domain(_t(spark, d).films, "films", rental.film_domain_rules())


# child table, child column, parent table, parent column
RENTAL_REFERENCES = [
    ("film_actors", "film_id", "films", "film_id"),
    ("film_actors", "actor_id", "actors", "actor_id"),
    ("inventory", "film_id", "films", "film_id"),
    ("inventory", "store_id", "stores", "store_id"),
    ("patrons", "store_id", "stores", "store_id"),
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("rentals", "customer_id", "patrons", "customer_id"),
    ("rentals", "staff_id", "stores", "manager_staff_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
    ("payments", "customer_id", "patrons", "customer_id"),
]


def check_foreign_key(spark, d):
    """Orphan references across the rental tables; NULL references pass."""
    t = _t(spark, d)
    return quality.union_reports(
        [
            quality.check_foreign_key(
                getattr(t, child), ccol, getattr(t, parent), pcol, child, f"{child}.{ccol}"
            )
            for child, ccol, parent, pcol in RENTAL_REFERENCES
        ]
    )


def key_sequence(spark, d, stored_max: int = 1000):
    """Dense surrogate keys for distinct payments after a stored maximum, by (date, id)."""
    t = _t(spark, d)
    rows = t.payments.distinct()
    keyed = continue_sequence(rows, "surrogate_id", stored_max, order_by=["payment_date", "payment_id"])
    return keyed.select("surrogate_id", "payment_id", "payment_date")


def bucketed_layout_write(spark: SparkSession, d: str, buckets: int = 16) -> DataFrame:
    """Store rentals and inventory bucketed on inventory_id, then join them without a shuffle."""
    t = _t(spark, d)
    r = layout.write_bucketed(t.rentals, "rentals", "inventory_id", buckets)
    i = layout.write_bucketed(t.inventory, "inventory", "inventory_id", buckets)
    return r.join(i.hint("merge"), "inventory_id").select("rental_id", "inventory_id", "film_id", "store_id")


def sorted_layout_write(spark: SparkSession, d: str, files: int | None = None) -> DataFrame:
    """Store rentals range-partitioned and sorted by rental date; return the table read back."""
    t = _t(spark, d)
    path = scratch_path(spark, "rentals-by-date")
    layout.write_range_sorted(t.rentals, path, "rental_date", files)
    return spark.read.parquet(path)


def clustered_layout_write(spark: SparkSession, d: str, files: int | None = None) -> DataFrame:
    """Store rentals clustered by date, customer and copy at once; return the table read back."""
    t = _t(spark, d)
    path = scratch_path(spark, "rentals-clustered")
    layout.write_clustered(t.rentals, path, ["rental_date", "customer_id", "inventory_id"], files)
    return spark.read.parquet(path)


def month_end_rentals_out(spark, d):
    """Copies out on rental and overdue at the end of each month, per store."""
    t = _t(spark, d)
    return rental.month_end_rentals_out(t.rentals, t.inventory, t.films)


def tables_reset(spark: SparkSession, d: str, afresh: bool = True, db: str = "starloom_rental") -> DataFrame:
    """Create the rental tables in database ``db`` from the raw tables, all afresh or only those absent."""
    t = _t(spark, d)
    return layout.reset_namespace(spark, db, RENTAL_TABLES, t, afresh=afresh)


RENTAL_TABLES = ["films", "actors", "film_actors", "stores", "inventory", "patrons", "rentals", "payments"]
