"""Ordered per-station sequence operations that stay balanced when one station is hot.

Lags over "readings" (``LAG(slp, 24)``), running "last value" fills and
global row numbers are window functions partitioned by station.  A plain
``Window.partitionBy(station)`` puts every row of a station into one task; if
one station holds a third of all rows that task holds a third of the data.

These operators first count rows per station (a partial aggregation, cheap
and balanced).  Stations above ``block_rows`` rows are *hot*: their time line
is cut into spans of time holding roughly ``block_rows`` rows each, and the
window runs per ``(station, block)``.  Values that must cross a block boundary (the first
``k`` rows of a block need the last ``k`` rows before it; a running fill needs
the last value of earlier blocks) are exchanged through small tables whose
size is bounded by the number of blocks, about ``rows / block_rows``, so they
are broadcast safely.  When no station is hot, the plain window is used and no
extra work is done.

The first order column must be the timestamp that defines the time line; the
others break ties.  Equal rows in every order column may come in any order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isobar.functions.times import seconds_index

# Rows per window task for a hot station.  Sized so a block sorts in memory on a
# typical executor while keeping the boundary tables tiny.
DEFAULT_BLOCK_ROWS = 4_000_000

_BLK = "_seq_blk"
_RN = "_seq_rn"
_G = "_seq_g"
_N = "_seq_n"
_HOT = "_seq_hot"


@dataclass
class Blocked:
    """Input rows with a block number; ``split`` tells whether any station was cut."""

    df: DataFrame
    key: str
    split: bool


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def block_by_time(df: DataFrame, key: str, ts: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Blocked:
    """Give each row a block number; only stations above ``block_rows`` rows get more than one.

    One small job counts rows per station and returns the hot stations only:
    at most ``rows / block_rows`` of them, so the list is bounded and is
    broadcast back to the rows.
    """
    spark: SparkSession = df.sparkSession
    h = seconds_index(ts)
    hot_rows = (
        df.where(F.col(ts).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.min(h).alias("h0"), F.max(h).alias("h1"))
        .where(F.col("n") > block_rows)
        .select(
            F.col(key).alias("_hot_key"),
            F.greatest(
                F.lit(1), F.floor((F.col("h1") - F.col("h0") + 1) * block_rows / F.col("n"))
            ).cast("long").alias("_seconds_per_block"),
        )
        .collect()
    )
    if not hot_rows:
        return Blocked(df.withColumn(_BLK, F.lit(0).cast("long")).withColumn(_HOT, F.lit(False)), key, False)
    hot = spark.createDataFrame(hot_rows, "_hot_key string, _seconds_per_block long")
    joined = df.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    blk = F.coalesce(F.floor(h / F.col("_seconds_per_block")).cast("long"), F.lit(0).cast("long"))
    out = joined.withColumn(_BLK, blk).withColumn(_HOT, F.col("_hot_key").isNotNull())
    return Blocked(out.drop("_hot_key", "_seconds_per_block"), key, True)


def _with_global_rank(b: Blocked, order: Sequence[str | Column]) -> DataFrame:
    """Row number within the block (``_seq_rn``), rows in the block (``_seq_n``) and the
    row number within the whole station (``_seq_g``)."""
    key = b.key
    w = Window.partitionBy(key, _BLK).orderBy(*_order_cols(order))
    rows = b.df.withColumn(_RN, F.row_number().over(w)).withColumn(
        _N, F.count(F.lit(1)).over(Window.partitionBy(key, _BLK))
    )
    if not b.split:
        return rows.withColumn(_G, F.col(_RN).cast("long"))
    counts = b.df.where(F.col(_HOT)).groupBy(key, _BLK).agg(F.count(F.lit(1)).alias("_cnt"))
    wo = Window.partitionBy(key).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(key).alias("_off_key"), F.col(_BLK).alias("_off_blk"),
        F.coalesce(F.sum("_cnt").over(wo), F.lit(0)).alias("_off"),
    )
    rows = rows.join(
        F.broadcast(offsets), (F.col(key) == F.col("_off_key")) & (F.col(_BLK) == F.col("_off_blk")), "left"
    )
    return rows.withColumn(_G, (F.col(_RN) + F.coalesce(F.col("_off"), F.lit(0))).cast("long")).drop(
        "_off_key", "_off_blk", "_off"
    )


def global_row_number(
    df: DataFrame, key: str, order: Sequence[str | Column], name: str = "row_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``row_number()`` over ``partitionBy(key).orderBy(order)``, balanced for hot keys."""
    ts = order[0] if isinstance(order[0], str) else None
    if ts is None:
        raise ValueError("the first order column must be the timestamp column name")
    b = block_by_time(df, key, ts, block_rows)
    out = _with_global_rank(b, order).withColumn(name, F.col(_G))
    return out.drop(_BLK, _RN, _G, _N, _HOT)


def ordered_lags(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    values: Sequence[str],
    lags: Sequence[int],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``<value>_lag<k>``: the value of the row ``k`` places earlier in the station's order.

    NULL when the station has fewer than ``k`` earlier rows.  Equivalent to
    ``lag(value, k).over(Window.partitionBy(key).orderBy(order))``.
    """
    ts = order[0]
    if not isinstance(ts, str):
        raise ValueError("the first order column must be the timestamp column name")
    b = block_by_time(df, key, ts, block_rows)
    w = Window.partitionBy(key, _BLK).orderBy(*_order_cols(order))
    names = {(v, k): f"{v}_lag{k}" for v in values for k in lags}
    if not b.split:
        out = b.df
        for (v, k), name in names.items():
            out = out.withColumn(name, F.lag(v, k).over(w))
        return out.drop(_BLK, _HOT)

    rows = _with_global_rank(b, order)
    for (v, k), name in names.items():
        rows = rows.withColumn(name, F.lag(v, k).over(w))
    depth = max(lags)
    # Sources: the last `depth` rows of every hot block hold every value a later
    # block can need.  Targets: the first `depth` rows of every hot block.
    tail = rows.where(F.col(_HOT) & (F.col(_RN) > F.col(_N) - depth)).select(
        F.col(key).alias("_src_key"), F.col(_G).alias("_src_g"), *[F.col(v).alias(f"_src_{v}") for v in values]
    )
    is_head = F.col(_HOT) & (F.col(_RN) <= depth)
    body = rows.where(~is_head)
    head = rows.where(is_head)
    for k in lags:
        src = tail.select(
            F.col("_src_key").alias(f"_k{k}"), (F.col("_src_g") + k).alias(f"_t{k}"),
            *[F.col(f"_src_{v}").alias(f"_v{k}_{v}") for v in values],
        )
        head = head.join(
            F.broadcast(src), (F.col(key) == F.col(f"_k{k}")) & (F.col(_G) == F.col(f"_t{k}")), "left"
        )
        for v in values:
            name = names[(v, k)]
            head = head.withColumn(
                name, F.when(F.col(_RN) <= k, F.col(f"_v{k}_{v}")).otherwise(F.col(name))
            )
        head = head.drop(f"_k{k}", f"_t{k}", *[f"_v{k}_{v}" for v in values])
    out = body.unionByName(head)
    return out.drop(_BLK, _RN, _G, _N, _HOT)


def ordered_fill(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    value: str,
    name: str,
    forward: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Running fill: ``name`` is the last non-null ``value`` at or before each row.

    With ``forward=False`` it is the first non-null value at or after the row.
    ``value`` may be a struct, so several fields of one source row travel together.
    """
    ts = order[0]
    if not isinstance(ts, str):
        raise ValueError("the first order column must be the timestamp column name")
    cols = _order_cols(order)
    if not forward:
        cols = [c.desc() for c in cols]
    b = block_by_time(df, key, ts, block_rows)
    frame = Window.partitionBy(key, _BLK).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    rows = b.df.withColumn(name, F.last(value, ignorenulls=True).over(frame))
    if not b.split:
        return rows.drop(_BLK, _HOT)
    rn = Window.partitionBy(key, _BLK).orderBy(*cols)
    rows = rows.withColumn(_RN, F.row_number().over(rn))
    # Last non-null value of each hot block, then carried over the blocks before each block.
    per_block = (
        rows.where(F.col(_HOT))
        .groupBy(key, _BLK)
        .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(_RN))).alias("_blk_last"))
    )
    blk_order = F.col(_BLK) if forward else F.col(_BLK).desc()
    wc = Window.partitionBy(key).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        F.col(key).alias("_c_key"), F.col(_BLK).alias("_c_blk"),
        F.last("_blk_last", ignorenulls=True).over(wc).alias("_carry"),
    )
    rows = rows.join(
        F.broadcast(carry), (F.col(key) == F.col("_c_key")) & (F.col(_BLK) == F.col("_c_blk")), "left"
    )
    rows = rows.withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
    return rows.drop("_c_key", "_c_blk", "_carry", _BLK, _RN, _HOT)
