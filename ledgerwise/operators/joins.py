"""Join helpers that keep shuffles balanced and broadcasts bounded.

``bounded_broadcast`` broadcasts a side only after checking that it holds at
most a given number of rows; a larger side is left to Spark's shuffle joins.
``skew_safe_join`` spreads the rows of hot keys of the large side over several
tasks by salting them, and copies the matching rows of the other side once per
salt, so a key holding a third of all rows no longer lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import checkpoint_root

# Rows of a side that may be broadcast to every task. Three narrow columns of
# one million rows stay well under Spark's own broadcast limits.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Share of the large side's rows from which a key counts as hot.
DEFAULT_HOT_SHARE = 0.02

_SALT = "__salt"


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, materialize: bool = False
) -> DataFrame:
    """Hint a broadcast of ``df`` when its size is within ``max_rows``; otherwise return it as is.

    With ``materialize``, ``df`` is first written once to the session's
    checkpoint folder, so that a computed side (an aggregate over the facts)
    is not recomputed by the size check and again by the join.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hot_values(df: DataFrame, column: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Values of ``column`` that may hold at least ``share`` of the rows, NULL excluded.

    One pass of Spark's frequent-items sketch; the answer has at most about
    ``1 / share`` values, with possible false positives but no misses.
    """
    row = df.select(column).stat.freqItems([column], support=share).first()
    if row is None:
        return []
    return [v for v in row[0] if v is not None]


def skew_safe_join(
    large: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "left",
    share: float = DEFAULT_HOT_SHARE,
    salts: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Equi-join ``large`` to ``other`` on ``key``, salting the hot keys of ``large``.

    Supports the joins that keep ``large`` as the driving side: inner, left,
    left_semi and left_anti. The salt of a row is a hash of its whole content,
    so a recomputed task assigns the same salts. Hot keys come from
    ``hot_values`` and are bounded in number, so the list placed in the plan
    stays small. Pass ``hot`` to reuse a list found earlier. By default there are as many ``salts``
    as shuffle partitions, so a piece of a hot key is never larger than an average partition.
    """
    if how not in {"inner", "left", "left_outer", "left_semi", "left_anti"}:
        raise ValueError(f"skew_safe_join does not support {how!r} joins")
    if hot is None:
        hot = hot_values(large, key, share)
    if not hot:
        return large.join(other, key, how)
    if salts is None:
        salts = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_large: Column = F.col(key).isin(hot)
    salted_large = large.withColumn(
        _SALT,
        F.when(is_hot_large, F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(salts)))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    salted_other = other.withColumn(
        _SALT,
        F.explode(
            F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    joined = salted_large.join(salted_other, [key, _SALT], how)
    return joined.drop(_SALT)
