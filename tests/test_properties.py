"""Property checks against plain Python on generated text (made-up strings)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.text import blank_to_null, truncate_utf8

# letters of one, two, three and four UTF-8 bytes, plus spaces and tabs
ALPHABET = st.sampled_from(list("ab \tñé€光夜") + ["😀", "𝄞"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.text(ALPHABET, max_size=12), st.integers(min_value=0, max_value=14)), min_size=1, max_size=30))
def test_truncation_is_the_longest_whole_character_prefix(spark, cases):
    df = spark.createDataFrame([(i, v, w) for i, (v, w) in enumerate(cases)], "i int, v string, w int")
    for w in sorted({c[1] for c in cases}):
        out = [r[1] for r in df.where(f"w = {w}").select("i", truncate_utf8("v", w)).orderBy("i").collect()]
        want = [v.encode("utf-8")[:w].decode("utf-8", "ignore") for v, ww in cases if ww == w]
        assert out == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=6), min_size=1, max_size=30))
def test_blank_means_only_white_space(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert out == [v if v.strip(" \t") else None for v in values]
