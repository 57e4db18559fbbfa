"""String cleaning: blanks to NULL, byte-width truncation, capitalisation, name joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty or white-space-only text becomes NULL; anything else is kept exactly.

    The pattern search stops at the first non-space character, so the test is cheap.
    """
    c = _col(c)
    return F.when(c.rlike(r"\S"), c)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Apply :func:`blank_to_null` to every string column, keeping column order."""
    return df.select(
        *[
            blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def truncate_utf8(c, width: int) -> Column:
    """Longest prefix of whole characters whose UTF-8 encoding fits in ``width`` bytes.

    A UTF-8 character is at most four bytes, so cutting the encoded bytes at ``width``,
    ``width-1``, ``width-2`` or ``width-3`` yields a valid string for at least one of
    them; the first valid cut is the longest prefix.
    """
    b = F.encode(_col(c), "UTF-8")
    cuts = [F.try_validate_utf8(F.substring(b, 1, width - k).cast("string")) for k in range(4) if width - k >= 0]
    fits = F.octet_length(_col(c)) <= F.lit(width)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).when(fits, _col(c)).otherwise(F.coalesce(*cuts))


def capitalize(c) -> Column:
    """Upper-case the first character and lower-case the rest ('MARY ANN' -> 'Mary ann')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def full_name(first, last, sep: str = " ") -> Column:
    """first, separator, last; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(sep), _col(last))
