"""Column expressions used by the table mappings.

Every function here returns a native Spark ``Column``: nothing runs in Python
per row, so the expressions stay inside whole-stage code generation and apply
to a whole table at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Raw gender codes and what they decode to; anything else is "unknown".
GENDER_CODES: Mapping[str, str] = {"m": "male", "f": "female"}
GENDER_DEFAULT = "unknown"

# Payment providers named by the first two characters of the transaction code;
# any other prefix is "Other".
PAYMENT_PREFIXES: Mapping[str, str] = {
    "AM": "Amazon",
    "PP": "PayPal",
    "OO": "Ogone",
    "AY": "Adyen",
}
PAYMENT_DEFAULT = "Other"

# Text form of a time column in the positional target files: yyyy-MM-dd HH:mm:ss
TEXT_TIME_LENGTH = 19


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_empty(c: ColumnOrName) -> Column:
    """NULL becomes the empty string; other values are kept as they are."""
    return F.coalesce(_col(c), F.lit(""))


def null_to_zero(c: ColumnOrName) -> Column:
    """NULL becomes zero of the column's own type; negatives and zeros are kept."""
    return F.coalesce(_col(c), F.lit(0))


def code_prefix(c: ColumnOrName, length: int = 2) -> Column:
    """First ``length`` characters (code points) of a code; NULL stays NULL."""
    return F.substring(_col(c), 1, length)


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    """Exact, case-sensitive lookup of a code in ``mapping``; NULL or unknown gives ``default``."""
    expr = None
    src = _col(c)
    for code, label in mapping.items():
        expr = (F.when(src == F.lit(code), F.lit(label)) if expr is None
                else expr.when(src == F.lit(code), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def decode_gender(c: ColumnOrName) -> Column:
    """``m`` -> male, ``f`` -> female, anything else (NULL, ``M``, `` f``...) -> unknown."""
    return decode(c, GENDER_CODES, GENDER_DEFAULT)


def decode_payment_method(code: ColumnOrName) -> Column:
    """Payment provider from the two-character prefix of a transaction code."""
    return decode(code_prefix(code), PAYMENT_PREFIXES, PAYMENT_DEFAULT)


def allocate_discount(price: ColumnOrName, total: ColumnOrName, discount: ColumnOrName) -> Column:
    """A line's share of its order's discount amount.

    ``price / total * discount`` when the discount is positive, computed in that
    order and not rounded; 0 when the discount is zero, negative or NULL; NULL
    when the discount is positive but the stored order total is zero or NULL,
    since the share is undefined there. NULL inputs count as 0.
    """
    p = null_to_zero(price).cast("double")
    t = null_to_zero(total).cast("double")
    d = null_to_zero(discount).cast("double")
    return (F.when(d > 0, F.when(t != 0, p / t * d))
            .otherwise(F.lit(0.0)))


def extract_vat(price: ColumnOrName, vat_rate: ColumnOrName) -> Column:
    """Tax contained in a tax-inclusive price: ``price / (100 + rate) * rate``.

    0 when the rate is zero, negative or NULL; NULL inputs count as 0; no rounding.
    """
    p = null_to_zero(price).cast("double")
    v = null_to_zero(vat_rate).cast("double")
    return F.when(v > 0, p / (F.lit(100.0) + v) * v).otherwise(F.lit(0.0))


def empty_time() -> Column:
    """A time column the source lacks: always NULL, rendered as ``''`` in text form."""
    return F.lit(None).cast("timestamp_ntz")


def timestamp_to_text(c: ColumnOrName) -> Column:
    """Render a time as ``yyyy-MM-dd HH:mm:ss`` (fraction dropped, no zone shift), ``''`` if NULL.

    A ``timestamp_ntz`` is cut from its own string form, which involves no time
    zone: formatting it with ``date_format`` would pass through the session
    zone and move wall-clock times that fall in a daylight-saving gap.
    """
    col = _col(c)
    text = F.substring(col.cast("timestamp_ntz").cast("string"), 1, TEXT_TIME_LENGTH)
    return null_to_empty(text)
