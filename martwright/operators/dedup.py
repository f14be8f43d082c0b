"""Latest row per key.

Implemented as a grouped ``max`` over a struct instead of a ranked window:
the aggregate combines map-side, so a key holding a large share of the rows
(including the single group that NULL keys form) is reduced in every task
before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that is greatest by ``order`` (compared in
    turn, NULLs lowest), ties broken by the remaining columns in table order.

    NULL keys form one group.  Output columns keep the input order.
    """
    key = list(key)
    order = [c for c in order if c not in key]
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = F.struct(*[F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order + rest)])
    best = df.groupBy(*key).agg(F.max(ranked).alias("_best"))
    pos = {c: i for i, c in enumerate(order + rest)}
    return best.select(*[
        F.col(f"`{c}`") if c in key else F.col(f"_best.o{pos[c]}").alias(c) for c in df.columns
    ])


def distinct_latest(df: DataFrame, content: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``content`` (NULLs equal), carrying the greatest ``order`` values."""
    return latest_per_key(df.select(*content, *order), content, order)
