"""Approximate aggregates stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from starloom.operators import layout
from starloom.plans import music
from starloom.plans.events import has_user, plays
from starloom.sources.tables import read_table


def test_distinct_listener_estimates(spark, sf01):
    log = read_table(spark, sf01, "listen_log")
    est = music.approx_song_listeners(log)
    exact = plays(log).where(has_user()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays_exact"), F.count_distinct("userId").alias("exact")
    )
    rows = est.join(exact, ["song", "artist"], "full").collect()
    assert all(r.plays == r.plays_exact for r in rows)
    close = sum(abs(r.listeners - r.exact) <= max(0.05 * r.exact, 1) for r in rows)
    assert close >= 0.95 * len(rows)


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    log = read_table(spark, sf01, "listen_log")
    q = {(r.month, r.level): r for r in music.approx_play_length_quantiles(log).collect()}
    p = plays(log).where(F.col("length").isNotNull()).select(
        F.trunc(F.to_date(F.timestamp_millis("ts")), "month").alias("month"), "level", "length"
    )
    groups = p.groupBy("month", "level").agg(F.sort_array(F.collect_list("length")).alias("v")).collect()
    for g in groups:
        r, n = q[(g.month, g.level)], len(g.v)
        assert r.plays == n
        for value, frac in ((r.p50, 0.5), (r.p95, 0.95)):
            lo = sum(x < value for x in g.v)
            hi = sum(x <= value for x in g.v)
            target = frac * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_a_larger_log_deals_its_songs_to_more_tasks(spark, sf01, monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 10_000)
    est = music.approx_song_listeners(read_table(spark, sf01, "listen_log"))
    assert est.rdd.getNumPartitions() == layout.bucket_count(read_table(spark, sf01, "listen_log")) > 8
