"""Joining a large record set to a small table without shuffling the large side on a hot key.

Many jobs join records to a table with one row per (table, partition) or per
(consumer, partition). Shuffling the records on such a key would put a whole log partition
into one task. When the small side has a proven size bound it is broadcast; otherwise the
large side is salted so that one key spreads over several tasks, and the small side is
copied once per salt value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Number of ways one key of the large side is split when the small side is not broadcast.
DEFAULT_SALT_BUCKETS = 32

_SALT = "_jn_salt"


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None. Reads at most limit+1 rows."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    known_rows: int | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``on`` (``how`` is inner or left).

    ``known_rows`` is an upper bound on ``small`` known from its construction (for example
    the partition count of a table); without one the size is checked with a bounded count.
    With ``null_safe`` a null key matches a null key.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_small supports inner and left joins")
    if null_safe:
        renamed = small.select(
            *[F.col(c).alias(f"_jn_r_{c}") if c in on else F.col(c) for c in small.columns]
        )
        cond = None
        for c in on:
            term = F.col(c).eqNullSafe(F.col(f"_jn_r_{c}"))
            cond = term if cond is None else cond & term
        rows = known_rows if known_rows is not None else bounded_rows(small)
        if rows is not None and rows <= BROADCAST_ROW_LIMIT:
            renamed = F.broadcast(renamed)
        return big.join(renamed, on=cond, how=how).drop(*[f"_jn_r_{c}" for c in on])
    rows = known_rows if known_rows is not None else bounded_rows(small)
    if rows is not None and rows <= BROADCAST_ROW_LIMIT:
        return big.join(F.broadcast(small), on=on, how=how)
    # The salt is the row's position in its input task, which a retried task reproduces
    # (a random salt could move a row between salt buckets on a retry).
    salted_big = big.withColumn(
        _SALT, F.pmod(F.monotonically_increasing_id(), F.lit(salt_buckets)).cast("int")
    )
    salted_small = small.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    return salted_big.join(salted_small, on=[*on, _SALT], how=how).drop(_SALT)
