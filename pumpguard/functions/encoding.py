"""Category codes, indicators and text keys as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpguard.presets import DEVICE_CODES


def map_category(col: Column | str, vocabulary: Sequence[str] = DEVICE_CODES) -> Column:
    """Code a string through a fixed dictionary (position = code); unknown or null gives null.

    The match is exact: case, surrounding spaces and full-width digits are unknown values.
    """
    pairs = chain.from_iterable((F.lit(v), F.lit(i)) for i, v in enumerate(vocabulary))
    return F.try_element_at(F.create_map(*pairs), F.col(col) if isinstance(col, str) else col).cast("int")


def one_hot(col: Column | str, n_codes: int, prefix: str) -> list[Column]:
    """0/1 indicator columns ``{prefix}_{k}`` for codes 0..n-1; a null code gives all zeros."""
    c = F.col(col) if isinstance(col, str) else col
    return [F.coalesce((c == k).cast("int"), F.lit(0)).alias(f"{prefix}_{k}") for k in range(n_codes)]


def double_text(col: Column | str) -> Column:
    """A double written as the shortest decimal that reads back as the same value.

    Whole numbers keep ``.0`` and no exponent is used (``3879.0``, ``12.5``, ``0.00001``);
    missing is ``nan``. The digits come from correctly rounded scientific forms with 15,
    16 and 17 significant digits: the first one that reads back as the value is taken
    and its trailing zeros dropped. (A 15-digit form that reads back is the only one of
    that length, so it is also the shortest.)
    """
    c = F.col(col) if isinstance(col, str) else col
    forms = [F.format_string(f"%.{p - 1}e", c) for p in (15, 16, 17)]
    sci = F.when(forms[0].cast("double") == c, forms[0]) \
        .when(forms[1].cast("double") == c, forms[1]).otherwise(forms[2])
    sign = F.regexp_extract(sci, r"^(-?)", 1)
    raw = F.concat(F.regexp_extract(sci, r"^-?(\d)", 1), F.regexp_extract(sci, r"^-?\d\.(\d+)e", 1))
    digits = F.regexp_replace(raw, r"(?<=\d)0+$", "")
    exp = F.regexp_extract(sci, r"e([+-]\d+)$", 1).cast("int")
    nd = F.length(digits)
    int_len = exp + 1
    big = F.when(nd <= int_len, F.concat(sign, F.rpad(digits, int_len, "0"), F.lit(".0"))) \
        .otherwise(F.concat(sign, digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, nd)))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return (F.when(c.isNull() | F.isnan(c), F.lit("nan"))
            .when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .when(exp >= 0, big).otherwise(small))


def int_text(col: Column | str) -> Column:
    """An integer as plain text; missing is ``nan``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("bigint").cast("string"), F.lit("nan"))


def composite_key(parts: Sequence[Column], sep: str = "#") -> Column:
    """Join already formatted parts with a separator; parts must not be null."""
    return F.concat_ws(sep, *parts)
