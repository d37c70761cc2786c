"""Validation and parsing rules for raw payment text.

Raw exports keep every field as text. These rules decide which text is a
usable amount or payment time, using regular expressions plus Spark's
``try_cast`` so that bad values become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict amount: optional minus, digits, optionally a dot and digits, nothing else.
# ``\z`` anchors at the very end (``$`` would also accept a trailing newline).
STRICT_AMOUNT_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"

# Lenient amount, after trimming outer spaces: optional sign, optional integer
# part, optional fraction, optional exponent ('1e3', '+5', '.5', '5.').
LENIENT_AMOUNT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Strict payment time: four-digit year, other fields one or two digits, a space.
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# ISO-style payment time: space or 'T' separator and an optional fraction.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?\z"
)

AMOUNT_TYPE = "decimal(12,2)"


def _as_text(c: Column) -> Column:
    return c.cast("string")


def strict_amount(c: Column) -> Column:
    """The amount as DECIMAL(12,2) (half-up), or NULL if the text is not a
    plain decimal or does not fit."""
    text = _as_text(c)
    return F.when(text.rlike(STRICT_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def strict_amount_is_valid(c: Column) -> Column:
    """True when the amount passes the strict rule; NULL amounts are False."""
    return F.coalesce(strict_amount(c).isNotNull(), F.lit(False))


def lenient_amount(c: Column) -> Column:
    """Any finite decimal number (sign, exponent allowed) as DOUBLE, else NULL."""
    text = F.trim(_as_text(c))
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(LENIENT_AMOUNT_PATTERN) & finite, value)


def _timestamp(c: Column, pattern: str) -> Column:
    text = _as_text(c)
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    )


def strict_timestamp(c: Column, data_type: str = "string") -> Column:
    """``yyyy-M-d H:m:s`` text as TIMESTAMP_NTZ; impossible dates become NULL.

    Already typed timestamps pass through unchanged, so the cleaner can run
    again on its own output.
    """
    if data_type.startswith("timestamp"):
        return c.cast("timestamp_ntz")
    return _timestamp(c, STRICT_TIMESTAMP_PATTERN)


def iso_timestamp(c: Column, data_type: str = "string") -> Column:
    """ISO-style date-time text (space or 'T', optional fraction) as TIMESTAMP_NTZ."""
    if data_type.startswith("timestamp"):
        return c.cast("timestamp_ntz")
    return _timestamp(c, ISO_TIMESTAMP_PATTERN)


def is_blank(c: Column) -> Column:
    """NULL or exactly the empty string."""
    return c.isNull() | (c == F.lit(""))


def is_unknown_payee(c: Column, ignore_case: bool = True) -> Column:
    """A payee that carries no bank: NULL, or the 'unknown' sentinel."""
    if ignore_case:
        return c.isNull() | (F.lower(c) == F.lit("unknown"))
    return c.isNull() | (c == F.lit("unknown"))


def has_dup_suffix(c: Column) -> Column:
    """Bank id ends with the literal '_DUP' in any letter case (NULL stays NULL)."""
    return F.upper(c).endswith("_DUP")
