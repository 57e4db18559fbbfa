"""The sales star, the sweep for peak demand and the column profile on small hand-built tables."""

import datetime as dt
import random

import pytest

from starloom.jobs import rental as jobs
from starloom.operators.profile import profile_columns
from starloom.operators.quality import QualityCheckError, raise_on_failure
from starloom.plans import occupancy, rental_star
from starloom.sinks.files import read_current, table_versions
from tests.test_rental import INV, RENT

D = dt.datetime


def test_second_run_changes_nothing_and_reports_are_written(spark, odd, tmp_path):
    out = str(tmp_path / "star")
    first = sorted(map(str, jobs.rental_star_load(spark, odd, out).collect()))
    assert sorted(map(str, jobs.rental_star_load(spark, odd, out).collect())) == first
    for name in ("sales", "date", "customer", "film", "store", "orphans", "checks"):
        assert table_versions(spark, f"{out}/{name}") == [1, 2]
        assert read_current(spark, f"{out}/{name}").count() > 0


def test_repeated_keys_and_empty_tables_fail_but_orphans_do_not(spark):
    fact = spark.createDataFrame([(1, 20240101, 5, None, 9)], "payment_id long, date_key int, customer_id long, film_id long, store_id long")
    stores = spark.createDataFrame([(1,), (2,)], "store_id long")
    raise_on_failure(rental_star.check_tables(fact, {"store": stores}))
    assert rental_star.report_orphans(fact, {"store": stores}).first().violations == 1
    for bad in (stores.union(stores), stores.limit(0)):
        with pytest.raises(QualityCheckError):
            raise_on_failure(rental_star.check_tables(fact, {"store": bad}))


def test_peak_counts_a_copy_once_and_not_at_the_moment_of_its_return(spark):
    day = lambda n: D(2024, 1, n)
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 7, 2)], INV)
    lent = [(1, day(1), day(5)), (1, day(2), day(3)), (2, day(5), day(6)), (2, day(8), day(8)), (4, day(1), None)]
    rentals = spark.createDataFrame([(i, a, copy, 1, b, 1) for i, (copy, a, b) in enumerate(lent)], RENT)
    got = {(r.film_id, r.store_id): tuple(r)[2:] for r in occupancy.film_peak_demand(inventory, rentals).collect()}
    assert got == {(7, 1): (2, 1, day(1)), (7, 2): (1, 0, None)}


def test_peak_of_one_crowded_film_equals_a_look_at_every_moment(spark):
    rnd = random.Random(3)
    start = D(2024, 1, 1)
    lent = []
    for i in range(300):
        a = start + dt.timedelta(hours=rnd.randint(0, 4000))
        lent.append((i, a, rnd.randint(1, 40), 1, rnd.choice([None, *[a + dt.timedelta(hours=rnd.randint(0, 900))] * 9]), 1))
    inventory = spark.createDataFrame([(i, 1, 1) for i in range(1, 41)], INV)
    got = occupancy.film_peak_demand(inventory, spark.createDataFrame(lent, RENT)).first()
    out = {t: len({c for _, a, c, _, b, _ in lent if a <= t and (b is None or b > t)}) for _, t, *_ in lent}
    peak = max(out.values())
    assert (got.peak_out, got.peak_from) == (peak, min(t for t, n in out.items() if n == peak))


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    df = spark.createDataFrame(
        [("ä ", 0.0, [1]), ("", -0.0, [1, None]), (" \t", None, None), (None, 1.5, [1]), ("ä", 1.5, [])], "s string, d double, e array<int>"
    ).withColumnRenamed("s", "a.b")
    assert {tuple(r)[1:] for r in profile_columns(df, "t").collect()} == {
        ("a.b", 5, 1, 2, 4, 3), ("d", 5, 1, 0, 2, None), ("e", 5, 1, 0, 3, None)}
    assert {tuple(r)[1:] for r in profile_columns(df.limit(0), "t").collect()} == {
        (name, 0, 0, 0, 0, None) for name in ("a.b", "d", "e")}
