"""Ranking helpers that stay distributed.

* ``top_n_per_group`` filters on ``row_number`` (or ``rank``/``dense_rank``) so
  Spark plans a partial ``WindowGroupLimit`` before the shuffle: a group holding
  a third of all rows still ships at most n rows per map partition.
* ``top_k`` is ``orderBy().limit(k)``, planned as ``TakeOrderedAndProject``
  (per-partition top-k, then a merge), never a full sort.

Every order must end with a unique key so that results do not depend on
partitioning; callers pass it as the last sort column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
    method: str = "row_number",
) -> DataFrame:
    """At most ``n`` rows per group (``row_number``), or all rows ranked ``<= n`` for
    ``rank``/``dense_rank``.  Keeps the rank as ``rank_col`` when given."""
    name = rank_col or "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, _RANKERS[method]().over(w)).filter(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def ordinal_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "Pos") -> DataFrame:
    """Numbers the rows of each group from 1 in ``order`` (no gaps, no shared places)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def rank_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank with gaps: 1 + the number of rows of the group that sort strictly before."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))
