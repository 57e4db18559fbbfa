"""The comparison with reference SQL pairs rows by value, not by the order they arrive in."""

import pytest

from tests.reference import compare

SQL = "SELECT * FROM (VALUES ('a', 209.48167::DOUBLE), ('a', 209.50469::DOUBLE), ('a', NULL)) t(name, length)"


@pytest.mark.parametrize("lengths, same", [
    ([209.48167, 209.50469, None], True), ([None, 209.50469, 209.48167], True), ([209.48167, 209.48169, None], False)])
def test_near_equal_numbers(spark, tmp_path, lengths, same):
    rows = spark.createDataFrame([("a", x) for x in lengths], "name string, length double").coalesce(1)
    assert (compare(rows, SQL, str(tmp_path)) == []) == same
