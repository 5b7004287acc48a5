"""Merge accounts that are one person's, and hand over all that refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def double_accounts(accounts: DataFrame) -> DataFrame:
    """(old_account, new_account) for accounts whose e-mail address is, but for case, that of a smaller id.

    White space counts, and an account without an address is nobody's double.
    """
    keyed = accounts.where(F.col("email") != "").select("id", F.lower("email").alias("address"))
    stays = keyed.groupBy("address").agg(F.min("id").alias("new_account"), F.count("*").alias("n")).where("n > 1")
    return (keyed.join(stays, "address").where(F.col("id") != F.col("new_account"))
            .select(F.col("id").alias("old_account"), "new_account"))


def hand_over(table: DataFrame, owner: str, doubles: DataFrame) -> DataFrame:
    """``table`` whose column ``owner`` names the accounts that stay; ``old_account`` tells where it did not before."""
    found = table.join(doubles.withColumnRenamed("old_account", owner), owner, "left")
    changed = F.col("new_account").isNotNull()
    return (found.withColumns({owner: F.coalesce("new_account", owner), "old_account": F.when(changed, F.col(owner))})
            .select(*table.columns, "old_account"))


def affected_records(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """(record, id, old_account, new_account) of handed-over tables: record -> (table, id column, owner column).

    Repeated rows of a record count once.
    """
    return reduce(DataFrame.unionByName, [
        table.where("old_account is not null")
        .select(F.lit(record).alias("record"), F.col(key).alias("id"), "old_account", F.col(owner).alias("new_account")).distinct()
        for record, (table, key, owner) in tables.items()])
