"""Joining rows to their groups when a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, key: str, groups: DataFrame, group_key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group; rows without one are left out.

    ``groups`` has one row per group and its number of rows in ``size``. Fewer groups than
    there are shuffle partitions can hold more than a partition's fair share, so those few
    are broadcast and their rows stay where they are. Only the other rows are shuffled.
    Both inputs are read several times, so they should be stored.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fair = (groups.agg(F.sum(size)).first()[0] or 0) / partitions
    large = F.broadcast(groups.where(F.col(size) > fair))
    other = rows.join(large.select(group_key), F.col(key) == F.col(group_key), "left_anti")
    return rows.join(large, F.col(key) == F.col(group_key)).unionByName(
        other.join(groups.where(F.col(size) <= fair), F.col(key) == F.col(group_key)))
