"""Spreading rows over shards by jump consistent hashing.

A key starts in shard 0 and jumps forward, each time to a pseudo-random shard that
only the key and its last shard decide, until the next jump would leave the
shards.  Appending a shard therefore moves rows only into the new one, and no ring
table has to be kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.llm.storage import staged


def _jumps(key: Column, shards: int, most: int) -> Column:
    """The last shard below ``shards`` and the next jump's target, after at most ``most`` jumps."""
    def jump(state: Column, _: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, state["target"]), 11) + 1) / F.lit(float(1 << 53))
        further = F.struct(state["target"].alias("shard"),
                           F.floor((state["target"] + 1) / share).alias("target"))
        return F.when(state["target"] < shards, further).otherwise(state)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("target"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key; null keys share the shard that a null hashes to.

    A key makes about ln(``shards``) jumps.  The few that need far more than that
    are followed to their end in a second pass.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    few = min(shards, 8 + 4 * math.ceil(math.log2(shards + 1)))
    quick = _jumps(key, shards, few)
    if few == shards:
        return quick["shard"].cast("int")
    return F.when(quick["target"] >= shards, quick["shard"]).otherwise(_jumps(key, shards, shards)["shard"]).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard if there were one more; other columns stay.

    Columns of these names are replaced.  Equal keys, so repeated rows too, share a shard.
    """
    return rows.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})


def number_slots(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``slot``: each row's place in its ``shard``, from 0 without gaps.

    Shards are numbered in parallel: rows fall into small groups by their key's
    hash, a group's rows are ordered by ``order``, and the sizes of the groups
    before it, one number for each shard and group, give its first slot.  The rows
    are staged, as they are read both to be counted and to be numbered.
    """
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = staged(rows.withColumn("_group", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(groups))), "sharded")
    sizes = grouped.groupBy("shard", "_group").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(*order)) - 1
    return (grouped.withColumn("_place", place).join(firsts, ["shard", "_group"])
            .withColumn("slot", F.col("_first") + F.col("_place")).drop("_group", "_first", "_place"))
