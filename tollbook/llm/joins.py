"""Joins that stay even when a few keys hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows counts as frequent, so there are fewer frequent keys than this.
FREQUENT = 1000


def attach(rows: DataFrame, facts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """The inner join of ``rows`` with ``facts``, which has one row per key and the number of its rows in ``count``.

    Frequent keys are fewer than ``FREQUENT`` by arithmetic, so their facts are
    broadcast; the other keys are small and meet in a shuffle.  ``rows`` and
    ``facts`` are read twice.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    is_frequent = F.col(count) * FREQUENT > total
    frequent = F.broadcast(facts.where(is_frequent))
    rest = rows.join(F.broadcast(facts.where(is_frequent).select(*keys)), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(rest.join(facts.where(~is_frequent), keys))
