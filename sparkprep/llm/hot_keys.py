"""Joins to a table of keys, some of which may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is joined by broadcast; there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 0.001


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, whose keys are unique and whose column ``count`` has each key's rows.

    Rows with a hot key stay where they are.  Both inputs are read twice, so they should be saved ones.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = F.broadcast(table.where(F.col(count) > HOT_SHARE * total))
    others = rows.join(hot.select(*keys), keys, "left_anti").join(table.where(F.col(count) <= HOT_SHARE * total), keys)
    return rows.join(hot, keys).unionByName(others)
