"""File readers and writers on small files written by the tests (all records are made up)."""

import datetime as dt
import gzip
import json
from starloom.sinks.files import read_csv_quoted, write_csv_quoted


def test_quoted_csv_round_trip_keeps_null_empty_and_quotes(spark, tmp_path):
    df = spark.createDataFrame([('a"b', "", None, " x ")], "a string, b string, c string, d string")
    write_csv_quoted(df, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert '"a""b"' in text
    back = read_csv_quoted(spark, str(tmp_path / "out"), df.schema)
    assert [tuple(r) for r in back.collect()] == [('a"b', "", None, " x ")]
