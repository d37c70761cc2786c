"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from paylens.functions.numeric import (
    pct,
    ratio_half_up,
    ratio_half_away,
)
from paylens.functions.rules import (
    STRICT_AMOUNT_PATTERN,
    LENIENT_AMOUNT_PATTERN,
    STRICT_TIMESTAMP_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    strict_amount,
    strict_amount_is_valid,
    lenient_amount,
    strict_timestamp,
    iso_timestamp,
    is_blank,
    is_unknown_payee,
    has_dup_suffix,
)
from paylens.functions.stages import stage_number, stage_order_key

__all__ = [
    "pct",
    "ratio_half_up",
    "ratio_half_away",
    "STRICT_AMOUNT_PATTERN",
    "LENIENT_AMOUNT_PATTERN",
    "STRICT_TIMESTAMP_PATTERN",
    "ISO_TIMESTAMP_PATTERN",
    "strict_amount",
    "strict_amount_is_valid",
    "lenient_amount",
    "strict_timestamp",
    "iso_timestamp",
    "is_blank",
    "is_unknown_payee",
    "has_dup_suffix",
    "stage_number",
    "stage_order_key",
]
