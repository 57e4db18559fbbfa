"""Results do not depend on how many partitions the shuffles use."""

import pytest

from starloom.jobs import music, rental, usage
from tests.reference import _norm


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [music.dim_users_current, music.user_level_history, music.session_summary, music.top_songs_per_month,
     rental.key_sequence, rental.customer_balance, usage.dim_counties, usage.usage_compound_trend],
)
def test_same_rows_with_3_or_13_partitions(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = _rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
