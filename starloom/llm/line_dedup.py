"""Drop lines that an earlier document already holds, told by bitmaps instead of moved text.

Every line becomes a 128-bit hash with its document and place. The hashes are range-partitioned and
sorted by document and place, so that one pass over a sorted run meets the first occurrence of each
line before all others. A line that stands in a third of all documents would make one such run
endless, so a run holds a line's occurrences in one slice of the documents only; what comes first in
its slice meets the other slices' firsts in a second, small run. What leaves the last run is a bit
for each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.decontamination import LOWER, UPPER
from starloom.llm.tables import stored

#: ASCII white space, which does not count at either end of a line.
BLANKS = " \t\n\x0b\x0c\r"
#: Parts that the occurrences of one line are dealt to.
SLICES = 4096
WORD_BITS = 64


def text_lines(text: Column) -> Column:
    r"""The lines of a text, split at ``\n``; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_places(docs: DataFrame, least_chars: int) -> DataFrame:
    """``(doc_id, place, high, low, slice)`` of each line whose key has ``least_chars`` characters or more."""
    lines = docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("place", "line"))
    keys = lines.select("doc_id", "place", F.translate(F.trim("line", F.lit(BLANKS)), UPPER, LOWER).alias("key"))
    return keys.filter(F.char_length("key") >= least_chars).select(
        "doc_id", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))


def keep_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``(doc_id, keep)`` for the documents that lose lines.

    Lines are compared without white space at both ends and without regard to the case of A-Z. One
    with ``least_chars`` characters or more that stands in several documents stays only in that
    with the smallest ``doc_id``, there as often as it occurs. ``keep`` lists 64-line words of the
    bitmap as ``(word, bits)``, a set bit for a line that stays; words without a dropped line are
    left out. ``doc_id`` must be unique and not NULL; other columns are ignored.
    """
    places = stored(_line_places(docs.select("doc_id", "text"), least_chars), "line-places")
    runs = places.repartitionByRange("high", "low", "slice")
    so_far = Window.partitionBy("high", "low", "slice").orderBy("doc_id", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("first", F.first("doc_id").over(so_far))
    across = Window.partitionBy("high", "low").orderBy("doc_id", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    firsts = runs.filter("doc_id = first").withColumn("first", F.first("doc_id").over(across))
    later = runs.filter("doc_id > first").unionByName(firsts.filter("doc_id > first"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % WORD_BITS)
    words = later.groupBy("doc_id", F.floor(F.col("place") / WORD_BITS).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def dropped_places(keep: Column) -> Column:
    """The places, from 0 on, of the lines that a bitmap of :func:`keep_bitmaps` drops."""
    def cleared(word: Column) -> Column:
        start = word["word"] * WORD_BITS
        places = F.sequence(start, start + (WORD_BITS - 1))
        return F.filter(places, lambda p: F.getbit(word["bits"], p - start) == 0)

    return F.flatten(F.transform(keep, cleared))


def kept_text(text: Column, keep: Column) -> Column:
    r"""The lines of ``text`` that ``keep`` does not drop, joined by ``\n``."""
    lines = text_lines(text)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped_places(keep))
    # The outer array hands the lines to the inner function as a value, so a text is split once, not once a line.
    both = F.array(F.struct(lines.alias("lines"), left.alias("left")))
    return F.get(F.transform(both, lambda b: F.array_join(F.transform(b["left"], lambda p: F.get(b["lines"], p)), "\n")), 0)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept)`` for every document: its text without the lines of
    :func:`keep_bitmaps`. NULL and empty texts have one line, which stays."""
    bitmaps = keep_bitmaps(docs, least_chars)
    n_dropped = F.coalesce(F.size(dropped_places(F.col("keep"))), F.lit(0))
    return docs.select("doc_id", "text").join(bitmaps, "doc_id", "left").select(
        "doc_id", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.when(F.col("keep").isNull(), 0).otherwise(n_dropped).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(
            kept_text(F.col("text"), F.col("keep"))).alias("kept"))
