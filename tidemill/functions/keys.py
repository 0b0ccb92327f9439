"""Parsing customer keys supplied as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, an optional sign, decimal digits, optional white space.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_bigint_key(text: Column) -> Column:
    """The 64-bit integer a string spells, or null when it spells none.

    Leading plus signs and zeros are accepted; empty strings, 'None', decimals
    and values beyond the 64-bit range give null instead of an error.
    """
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
