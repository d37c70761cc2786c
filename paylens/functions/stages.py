"""Funnel stage ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stage_number(c: Column, stage_ids: Sequence[str]) -> Column:
    """1-based position of the stage id in the funnel, NULL for any other id.

    Matching is on exact text, so 'stg3' or ' STG2' have no number.
    """
    pos = F.array_position(F.array(*[F.lit(s) for s in stage_ids]), c).cast("int")
    return F.when(pos > 0, pos)


def stage_order_key(c: Column, stage_ids: Sequence[str]) -> Column:
    """Stage number, with unknown ids sorting after the last stage."""
    return F.coalesce(stage_number(c, stage_ids), F.lit(len(stage_ids) + 1))
