"""Rental routines on small hand-built tables (names and amounts are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import rental

INV = "inventory_id bigint, film_id bigint, store_id bigint"
RENT = "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz, staff_id bigint"
FILMS = "film_id bigint, title string, rental_rate decimal(4,2), rental_duration smallint, category_name string"
PAY = "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz"
D = dt.datetime


def test_in_stock_never_rented_returned_and_open(spark):
    inv = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 1)], INV)
    rentals = spark.createDataFrame(
        [(1, D(2024, 1, 1), 2, 9, D(2024, 1, 2), 1), (2, D(2024, 1, 3), 3, 9, None, 1), (3, D(2024, 1, 4), 3, 8, None, 1)], RENT
    )
    assert dict(rental.inventory_in_stock(inv, rentals).collect()) == {1: True, 2: True, 3: False}
    assert [r.inventory_id for r in rental.film_not_in_stock(inv, rentals).collect()] == [3]
    assert dict(rental.inventory_held_by(rentals).collect()) == {3: 8}


def test_balance_rate_plus_late_days_minus_payments(spark):
    patrons = spark.createDataFrame([(7,), (8,)], "customer_id bigint")
    inv = spark.createDataFrame([(1, 1, 1)], INV)
    films = spark.createDataFrame([(1, "F", Decimal("4.99"), 3, "C")], FILMS)
    rentals = spark.createDataFrame([(1, D(2024, 1, 1), 1, 7, D(2024, 1, 6), 1)], RENT)
    pays = spark.createDataFrame([(1, 7, 1, 1, Decimal("1.00"), D(2024, 1, 6)), (1, 7, 1, 1, Decimal("1.00"), D(2024, 1, 6))], PAY)
    out = dict(rental.customer_balance(patrons, rentals, inv, films, pays, D(2024, 6, 30, 23, 59, 59)).collect())
    assert out == {7: Decimal("5.99"), 8: Decimal("0.00")}


def test_rewards_thresholds_are_strict_and_positive(spark):
    patrons = spark.createDataFrame([(7, 1, "A", "B", None)], "customer_id bigint, store_id bigint, first_name string, last_name string, email string")
    pays = spark.createDataFrame([(i, 7, 1, i, Decimal("2.50"), D(2024, 3, 5)) for i in range(4)], PAY)
    assert rental.rewards_report(patrons, pays, D(2024, 6, 15), 3, Decimal("10.00")).count() == 0
    assert rental.rewards_report(patrons, pays, D(2024, 6, 15), 3, Decimal("9.99")).count() == 1
    with pytest.raises(ValueError):
        rental.rewards_report(patrons, pays, D(2024, 6, 15), 0, Decimal("1"))


def test_search_terms_keep_positions_of_stop_words(spark):
    films = spark.createDataFrame([(1, "THE ÜBER Dog", "a dog in 2 parks")], "film_id bigint, title string, description string")
    out = {r.term: r.positions for r in rental.film_search_terms(films).collect()}
    assert out == {"über": [2], "dog": [3, 5], "2": [7], "parks": [8]}
