"""Join helpers: left enrichment with lookups of a checked size.

A lookup is shipped whole to every task (broadcast) only after a check
proves it has at most ``max_rows`` rows; otherwise the join is left to the
planner (sort-merge, revised at run time by adaptive execution, which also
splits skewed partitions). The check reads at most ``max_rows + 1`` rows of
each lookup, and all lookups of one plan are checked in a single job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast. Bank, stage and error-code
# masters are small and fixed; the device master grows with the user base
# and is only broadcast while it stays under the bound.
DEFAULT_BROADCAST_ROWS = 200_000


def table_sizes(
    capped: Mapping[str, DataFrame],
    cap: int,
    exact: Mapping[str, DataFrame] | None = None,
    keyed: Mapping[str, tuple[DataFrame, str]] | None = None,
) -> dict[str, int]:
    """Row counts of several tables in one job: those in ``capped`` counted
    up to ``cap + 1`` rows (so a large table is never read whole for a size
    check), those in ``exact`` counted fully. Tables in ``keyed`` (name ->
    (table, key column)) are counted fully too, and the rows of their most
    frequent non-null key are reported under ``"<name>.largest_key"`` (0 when
    no key is set); the count per key aggregates partially before its
    shuffle, and only row counts are read from the scans."""
    parts = [df.limit(cap + 1).select(F.lit(name).alias("table"), F.lit(1).alias("n"),
                                      F.lit(None).cast("long").alias("key_n"))
             for name, df in capped.items()]
    parts += [df.select(F.lit(name).alias("table"), F.lit(1).alias("n"),
                        F.lit(None).cast("long").alias("key_n"))
              for name, df in (exact or {}).items()]
    for name, (df, key) in (keyed or {}).items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.select(F.lit(name).alias("table"), "n",
                                    F.when(F.col(key).isNotNull(), F.col("n")).alias("key_n")))
    if not parts:
        return {}
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    found = {r.table: r for r in union.groupBy("table")
             .agg(F.sum("n").alias("n"), F.max("key_n").alias("key_n")).collect()}
    sizes = {name: (found[name].n if name in found else 0)
             for name in [*capped, *(exact or {}), *(keyed or {})]}
    for name in keyed or {}:
        sizes[f"{name}.largest_key"] = (found[name].key_n or 0) if name in found else 0
    return sizes


def small_lookups(
    lookups: Mapping[str, DataFrame],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    sizes: Mapping[str, int] | None = None,
) -> dict[str, bool]:
    """For each named lookup, whether it has at most ``max_rows`` rows,
    from ``sizes`` when given (see :func:`table_sizes`), else counted here
    in one job."""
    sizes = sizes if sizes is not None else table_sizes(lookups, max_rows)
    return {name: sizes[name] <= max_rows for name in lookups}


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    return F.broadcast(df) if small_lookups({"df": df}, max_rows)["df"] else df


def enrich(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    columns: dict[str, str],
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join ``lookup`` on exact key equality and add its columns renamed.

    ``columns`` maps lookup column -> output name. Repeated lookup keys
    repeat fact rows, as a relational left join does. ``broadcast`` is the
    outcome of a size check (:func:`small_lookups`); ``None`` checks here.
    """
    key_alias = f"__{lookup_key}_lookup"
    right = lookup.select(
        F.col(lookup_key).alias(key_alias),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    ).where(F.col(key_alias).isNotNull())
    if broadcast is None:
        right = broadcast_if_small(right)
    elif broadcast:
        right = F.broadcast(right)
    return fact.join(right, fact[fact_key] == right[key_alias], "left").drop(key_alias)


# A key with more rows than this on the large side of a join is served by
# broadcast instead of by a shuffle partition of its own.
DEFAULT_HOT_ROWS = 1_000_000
# At most this many keys are ever treated as hot, so the hot side is a
# bounded broadcast.
DEFAULT_MAX_HOT_KEYS = 100_000


def hot_threshold(
    total_rows: int, hot_rows: int = DEFAULT_HOT_ROWS, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS
) -> int:
    """Rows above which a key is hot: ``hot_rows``, raised until at most
    ``max_hot_keys`` keys can pass it (``total_rows`` / threshold), which
    bounds how many keys the broadcast path can ever carry."""
    return max(hot_rows, -(-total_rows // max_hot_keys))


def hot_keys(
    big: DataFrame,
    key: str,
    total_rows: int,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Keys holding more than :func:`hot_threshold` rows of ``big``.

    The count per key aggregates partially before its shuffle, so a hot key
    arrives as one partial count per task."""
    threshold = hot_threshold(total_rows, hot_rows, max_hot_keys)
    return (
        big.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > F.lit(threshold))
        .select(key)
    )


def skew_split_join(
    big: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    total_rows: int | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    largest_key_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with ``other`` on ``key`` so that no key of ``big``
    lands whole in one task, however many rows it has.

    ``other`` holds at most one row per key (a deduplicated table). Whether
    any key is hot is known before planning, from ``total_rows`` (the rows
    of ``big``) and ``largest_key_rows`` (the rows of its most frequent key);
    both are measured here in one job when not given (see
    :func:`table_sizes`). Without a hot key, which is the usual case, this is
    the ordinary shuffled join, whose output stays hash-partitioned on
    ``key`` so later per-key aggregates need no further shuffle. With hot
    keys (see :func:`hot_keys`), their rows of ``big`` meet the broadcast
    rows of ``other`` for those keys without any shuffle, and all other rows
    take the ordinary shuffled join. ``how`` is 'inner', 'left' or
    'left_semi'."""
    if total_rows is None or largest_key_rows is None:
        sizes = table_sizes({}, 0, keyed={"big": (big, key)})
        total_rows, largest_key_rows = sizes["big"], sizes["big.largest_key"]
    if largest_key_rows <= hot_threshold(total_rows, hot_rows, max_hot_keys):
        return big.join(other, key, how)
    hot = F.broadcast(hot_keys(big, key, total_rows, hot_rows, max_hot_keys))
    big_hot = big.join(hot, key, "left_semi")
    big_cold = big.join(hot, key, "left_anti")
    other_hot = other.join(hot, key, "left_semi")
    return big_cold.join(other, key, how).unionByName(
        big_hot.join(F.broadcast(other_hot), key, how)
    )
