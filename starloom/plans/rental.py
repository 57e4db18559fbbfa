"""Film-rental marts: stock, balances, activity, revenue and the catalog reports.

The per-id routines of a rental database (is this copy in stock, who holds it, what does
a customer owe) are computed here for all ids at once, as joins and grouped sums.
Payments carry no declared key and are delivered with exact repeats, so every money
total first removes repeated payment rows.

``films``, ``actors``, ``film_actors`` and ``stores`` are catalogs of fixed size; they
are broadcast to the tasks holding the growing tables (rentals, payments, inventory,
patrons) once their estimated size is checked, and the growing tables are never
broadcast by hand. Joins between growing tables are left to
adaptive execution, which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.aggregates import group_concat, percent_change
from starloom.operators.broadcast import small_side
from starloom.functions.text import capitalize, full_name
from starloom.functions.time import last_day_of_month, month_start, months_back_start, whole_days_between


def catalog(df: DataFrame) -> DataFrame:
    """Broadcast a fixed-size catalog table, after checking its estimated size."""
    return small_side(df)


def unique_payments(payments: DataFrame) -> DataFrame:
    """Payments with exact repeated rows counted once."""
    return payments.distinct()


def open_rentals(rentals: DataFrame) -> DataFrame:
    """Inventory ids with at least one rental not yet returned, once each."""
    return rentals.where(F.col("return_date").isNull()).select("inventory_id").distinct()


# ---------------------------------------------------------------- stock


def inventory_in_stock(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    out = open_rentals(rentals).withColumn("_out", F.lit(True))
    return inventory.select("inventory_id").join(out, "inventory_id", "left").select(
        "inventory_id", F.col("_out").isNull().alias("in_stock")
    )


def film_in_stock(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Copies on the shelf, per film and store."""
    return inventory.join(open_rentals(rentals), "inventory_id", "left_anti").select(
        "film_id", "store_id", "inventory_id"
    )


def film_not_in_stock(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Copies rented out, per film and store (several open rentals give one row)."""
    return inventory.join(open_rentals(rentals), "inventory_id", "left_semi").select(
        "film_id", "store_id", "inventory_id"
    )


def film_stock_counts(inventory: DataFrame, rentals: DataFrame, films: DataFrame) -> DataFrame:
    """Copies held, on the shelf and out, per film and store, with the film title."""
    out = open_rentals(rentals).withColumn("_out", F.lit(1))
    counts = (
        inventory.join(out, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count("_out").alias("out"))
    )
    titled = counts.join(catalog(films.select("film_id", "title")), "film_id", "left")
    return titled.select(
        "film_id", "store_id", "title", "copies", (F.col("copies") - F.col("out")).alias("in_stock"), "out"
    )


def inventory_held_by(rentals: DataFrame) -> DataFrame:
    """The customer on each copy's open rental; the latest (rental_date, rental_id) if several."""
    return (
        rentals.where(F.col("return_date").isNull())
        .groupBy("inventory_id")
        .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id"))
    )


# ---------------------------------------------------------------- money


def customer_balance(
    patrons: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    payments: DataFrame,
    effective: datetime,
) -> DataFrame:
    """Rental fees plus one unit per overdue day minus payments, up to ``effective``.

    Rentals count when rented on or before the date; a returned rental adds a late fee
    for every whole day beyond the film's allowed duration even if returned after the
    date; an unreturned one adds none. Payments count when paid on or before the date.
    """
    eff = F.lit(effective).cast("timestamp_ntz")
    film_terms = catalog(films.select("film_id", "rental_rate", "rental_duration"))
    r = (
        rentals.where(F.col("rental_date") <= eff)
        .select("customer_id", "inventory_id", "rental_date", "return_date")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film_terms, "film_id")
    )
    late_days = F.when(
        F.col("return_date").isNotNull(),
        F.greatest(whole_days_between("rental_date", "return_date") - F.col("rental_duration"), F.lit(0)),
    ).otherwise(F.lit(0))
    charges = r.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("_fees"), F.sum(late_days).alias("_late")
    )
    paid = (
        unique_payments(payments)
        .where(F.col("payment_date") <= eff)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("_paid"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        patrons.select("customer_id")
        .join(charges, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            (
                F.coalesce(F.col("_fees").cast("decimal(20,2)"), zero)
                + F.coalesce(F.col("_late").cast("decimal(20,2)"), zero)
                - F.coalesce(F.col("_paid").cast("decimal(20,2)"), zero)
            )
            .cast("decimal(20,2)")
            .alias("balance"),
        )
    )


def customer_rental_activity(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame, payments: DataFrame
) -> DataFrame:
    """Per customer and rental month: rentals, distinct films, late returns and money paid."""
    paid = unique_payments(payments).groupBy("rental_id").agg(F.sum("amount").alias("_paid"))
    r = (
        rentals.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
        .join(catalog(films.select("film_id", "rental_duration")), "film_id", "left")
        .join(paid, "rental_id", "left")
    )
    late = F.col("return_date").isNotNull() & (
        whole_days_between("rental_date", "return_date") > F.col("rental_duration")
    )
    return r.groupBy("customer_id", month_start("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("film_id").alias("films"),
        F.count_if(late).alias("late"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(25,2)").alias("paid"),
    )


def payments_by_store(payments: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Unique payments with the store holding the rented copy; unresolved payments drop."""
    return (
        unique_payments(payments)
        .select("rental_id", "amount", "payment_date")
        .join(rentals.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
    )


def monthly_store_revenue(payments: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue and payment count per store and month, with the change from the month before."""
    monthly = (
        payments_by_store(payments, rentals, inventory)
        .groupBy("store_id", month_start("payment_date").alias("month"))
        .agg(F.sum("amount").cast("decimal(25,2)").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    # one row per month, so a store's window stays small
    by_month = Window.partitionBy("store_id").orderBy("month")
    follows = F.col("store_id").isNotNull() & (F.add_months(F.lag("month").over(by_month), 1) == F.col("month"))
    before = F.when(follows, F.lag("revenue").over(by_month))
    return monthly.withColumn("_prev", before).select(
        "store_id", "month", "revenue", "payments", percent_change("revenue", "_prev").alias("pct_change")
    )


def overdue_rentals(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame, patrons: DataFrame, as_of: datetime
) -> DataFrame:
    """Rentals out at ``as_of`` for more whole days than their film allows."""
    t = F.lit(as_of).cast("timestamp_ntz")
    r = (
        rentals.where(
            (F.col("rental_date") <= t) & (F.col("return_date").isNull() | (F.col("return_date") > t))
        )
        .select("rental_id", "customer_id", "inventory_id", "rental_date")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(catalog(films.select("film_id", "title", "rental_duration")), "film_id")
        .withColumn("_days", whole_days_between("rental_date", t))
        .where(F.col("_days") > F.col("rental_duration"))
    )
    names = patrons.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    return r.join(names, "customer_id", "left").select(
        "rental_id",
        "customer_id",
        "customer_name",
        "film_id",
        "title",
        (F.col("_days") - F.col("rental_duration")).cast("int").alias("days_overdue"),
    )


def month_end_rentals_out(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Copies out and overdue per store at the end of each month in which rentals began.

    A rental counts at each month's end between its start and its return, so a row is repeated
    once per month it lasted and never compared with all months.
    """
    month = F.trunc("rental_date", "month")
    first, last = rentals.agg(F.min(month), F.max(month)).first()
    ends = lambda start, end: F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    bounds = F.lit(first).cast("date"), F.lit(last).cast("date")
    stores = inventory.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    every = stores.select("store_id", F.explode(ends(*bounds)).alias("month"))

    returned = F.add_months(F.trunc("return_date", "month"), -1)
    copies = inventory.select("inventory_id", "store_id", "film_id").distinct()
    cut = F.add_months("month", 1).cast("timestamp_ntz")
    out = (
        rentals.select("inventory_id", "rental_date", F.explode(ends(month, F.least(returned, bounds[1]))).alias("month"))
        .join(copies, "inventory_id")
        .join(catalog(films.select("film_id", "rental_duration")), "film_id", "left")
        .withColumn("_late", whole_days_between("rental_date", cut) > F.col("rental_duration"))
        .groupBy("store_id", "month")
        .agg(
            F.count_distinct("inventory_id").alias("copies_out"),
            F.count_distinct(F.when(F.col("_late"), F.col("inventory_id"))).alias("overdue"),
        )
    )
    return every.join(out, ["store_id", "month"], "left").select(
        last_day_of_month("month").alias("month_end"),
        "store_id",
        F.coalesce("copies_out", F.lit(0)).alias("copies_out"),
        F.coalesce("overdue", F.lit(0)).alias("overdue"),
    )


def rewards_report(
    patrons: DataFrame,
    payments: DataFrame,
    as_of: datetime,
    min_purchases: int,
    min_amount,
    months_back: int = 3,
) -> DataFrame:
    """Customers whose payment count and total both exceed the thresholds in one month.

    The month is the calendar month ``months_back`` months before the month of ``as_of``.
    Thresholds must be positive.
    """
    if min_purchases <= 0 or float(min_amount) <= 0:
        raise ValueError("minimum purchases and amount must be greater than 0")
    start = months_back_start(F.lit(as_of).cast("date"), months_back)
    end = F.add_months(start, 1)
    d = F.to_date("payment_date")
    qualifying = (
        unique_payments(payments)
        .where((d >= start) & (d < end))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
        .where((F.col("_n") > min_purchases) & (F.col("_sum") > F.lit(min_amount).cast("decimal(20,2)")))
    )
    return patrons.join(qualifying.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "store_id", "first_name", "last_name", "email"
    )


# ---------------------------------------------------------------- reports


def report_actor_films(actors: DataFrame, film_actors: DataFrame, films: DataFrame) -> DataFrame:
    """Per actor, 'Category: title, title' parts for each category of their films."""
    fa = film_actors.select("actor_id", "film_id").join(
        catalog(films.where(F.col("category_name").isNotNull()).select("film_id", "title", "category_name")),
        "film_id",
    )
    per_cat = fa.groupBy("actor_id", "category_name").agg(
        group_concat("title", distinct=True).alias("_titles")
    )
    parts = per_cat.select("actor_id", F.concat("category_name", F.lit(": "), "_titles").alias("_part"))
    info = parts.groupBy("actor_id").agg(group_concat("_part", distinct=True).alias("film_info"))
    return actors.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


def report_customers(patrons: DataFrame) -> DataFrame:
    return patrons.select(
        F.col("customer_id").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


def _film_list(films: DataFrame, film_actors: DataFrame, actors: DataFrame, name) -> DataFrame:
    cast = (
        film_actors.select("actor_id", "film_id")
        .join(catalog(actors.select("actor_id", "first_name", "last_name")), "actor_id")
        .groupBy("film_id")
        .agg(group_concat(name).alias("actors"))
    )
    f = films.where(F.col("category_name").isNotNull())
    return f.join(cast, "film_id").select(
        F.col("film_id").alias("fid"),
        "title",
        "description",
        F.col("category_name").alias("category"),
        F.col("rental_rate").alias("price"),
        "length",
        "rating",
        "actors",
    )


def report_films(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Films with a category and a cast; cast as 'FIRST LAST' names in binary order."""
    return _film_list(films, film_actors, actors, full_name("first_name", "last_name"))


def report_films_capitalized(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """As :func:`report_films`, names capitalized and run together ('Mary annLee')."""
    return _film_list(films, film_actors, actors, F.concat(capitalize("first_name"), capitalize("last_name")))


def report_sales_by_category(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    s = (
        unique_payments(payments)
        .select("rental_id", "amount")
        .join(rentals.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(catalog(films.where(F.col("category_name").isNotNull()).select("film_id", "category_name")), "film_id")
    )
    return (
        s.groupBy(F.col("category_name").alias("category"))
        .agg(F.sum("amount").cast("decimal(25,2)").alias("total_sales"))
        .orderBy(F.col("total_sales").desc())
    )


def report_sales_by_store(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Payments by the store holding the rented copy, labelled 'city,country' with its manager."""
    totals = (
        payments_by_store(payments, rentals, inventory)
        .groupBy("store_id")
        .agg(F.sum("amount").cast("decimal(25,2)").alias("total_sales"))
    )
    labels = catalog(
        stores.select(
            "store_id",
            F.concat("city", F.lit(","), "country").alias("store"),
            full_name("manager_first_name", "manager_last_name").alias("manager"),
            "city",
            "country",
        )
    )
    return (
        totals.join(labels, "store_id", "left")
        .orderBy("country", "city")
        .select("store_id", "store", "manager", "total_sales")
    )


def report_staff(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("manager_staff_id").alias("id"),
        full_name("manager_first_name", "manager_last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.col("store_id").alias("sid"),
    )


# Words left out of film search terms (their positions still count).
SEARCH_STOP_WORDS = ["a", "an", "and", "about", "in", "near", "of", "the", "to"]


def film_search_terms(films: DataFrame, stop_words: list[str] = SEARCH_STOP_WORDS) -> DataFrame:
    """Search terms with 1-based word positions from title and description, no stemming."""
    words = films.select("film_id", phrase_words(F.concat_ws(" ", "title", "description")).alias("_w"))
    exploded = words.select("film_id", F.posexplode("_w").alias("_pos", "term"))
    kept = exploded.where(~F.col("term").isin(stop_words))
    return kept.groupBy("film_id", "term").agg(
        F.array_sort(F.collect_list((F.col("_pos") + 1).cast("int"))).alias("positions")
    )


def phrase_words(text: Column) -> Column:
    """The words of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def search_phrases(terms: DataFrame, phrases: DataFrame, stop_words: list[str] = SEARCH_STOP_WORDS) -> DataFrame:
    """Films that hold each ``phrase``, found in the terms of :func:`film_search_terms` alone, best first.

    A phrase matches where its words stand in the same order and at the same distances; in place of
    a stop word any word may stand. Each word says where the phrase would begin if it matched there,
    so a match is a beginning that all words agree on. ``hits`` counts matches, ``first_position``
    is where the first one's first word stands, and films with equal hits and position share a rank.
    Phrases of stop words only match nothing.
    """
    words = phrases.select("phrase").distinct().select("phrase", F.posexplode(phrase_words(F.col("phrase"))).alias("at", "term"))
    words = words.where(~F.col("term").isin(stop_words))
    shape = words.groupBy("phrase").agg(F.count("*").alias("words"), F.min("at").alias("first"))
    spots = terms.join(words, "term").select("phrase", "film_id", "at", F.explode("positions").alias("position"))
    agreed = spots.groupBy("phrase", "film_id", (F.col("position") - F.col("at")).alias("begin")).agg(F.count("*").alias("found"))
    hits = agreed.join(shape, "phrase").where("found = words").groupBy("phrase", "film_id").agg(
        F.count("*").alias("hits"), F.min(F.col("begin") + F.col("first")).cast("int").alias("first_position"))
    best = Window.partitionBy("phrase").orderBy(F.desc("hits"), "first_position")
    return hits.withColumn("rank", F.rank().over(best))


# ---------------------------------------------------------------- subtotals


def sales_subtotals(payments: DataFrame, patrons: DataFrame) -> DataFrame:
    """Revenue, payments and paying customers by time (all, year, month) and place (all, country, city).

    Every level of time is combined with every level of place in one pass. Columns that a row sums
    over are NULL. Payments are first added up for each customer and month, so the nine levels are
    worked out from far fewer rows. Payments of unknown customers are left out.
    """
    homes = patrons.select("customer_id", "country", "city")
    paid = unique_payments(payments).select(
        "customer_id", "amount", F.year("payment_date").alias("year"), F.month("payment_date").alias("month"))
    slim = paid.groupBy("customer_id", "year", "month").agg(F.sum("amount").alias("amount"), F.count("*").alias("payments"))
    levels = [time + place for time in ([], ["year"], ["year", "month"]) for place in ([], ["country"], ["country", "city"])]
    sets = [[F.col(c) for c in level] for level in levels]
    return slim.join(homes, "customer_id").groupingSets(sets, "year", "month", "country", "city").agg(
        F.sum("amount").cast("decimal(25,2)").alias("revenue"), F.sum("payments").alias("payments"),
        F.count_distinct("customer_id").alias("customers"))


# ---------------------------------------------------------------- declared domains

RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]


def film_domain_rules() -> dict:
    """Predicates that are true for a film value outside its declared domain."""
    return {
        "rating_enum": ~F.col("rating").isin(RATINGS),
        "release_year_range": ~F.col("release_year").between(1901, 2155),
        "title_width": F.char_length("title") > 255,
        "rental_duration_positive": ~(F.col("rental_duration") > 0),
    }
