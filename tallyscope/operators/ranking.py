"""Ranking helpers that stay distributed.

* ``top_n_per_group`` ranks within groups without sending a whole group to one task: each
  input partition first keeps its top ``n`` per group (Spark's partial group limit, or a salted
  first cut for large ``n``), so a hot group of a third of all rows is cut down before the
  shuffle.
* ``global_rank`` numbers all rows in a total order with a range-partitioned sort plus
  per-partition offsets, the DataFrame form of ``zipWithIndex``; no window without a partition
  key, so no single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.session import shared_dir


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    n: int,
    rank_col: str = "rank",
    salt_cols: list[str] | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (a total order), with ``rank_col``.

    Spark plans ``row_number() <= n`` as a partial group limit on each input partition before
    the shuffle (``WindowGroupLimit``), so a hot group reaches its final task as at most ``n``
    rows per input partition. Above the optimizer's group-limit threshold that does not
    happen, so ``salt_cols`` then spread a group over ``salt_buckets`` slices for a first cut.
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if salt_cols and n > threshold:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
        slice_window = Window.partitionBy(*group_cols, salt).orderBy(*order_cols)
        df = df.withColumn("_pre", F.row_number().over(slice_window)).where(F.col("_pre") <= n).drop("_pre")
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def global_rank(df: DataFrame, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in the total order ``order_cols``.

    The sorted rows are checkpointed into the shared folder once, so the partition sizes and
    the rows they number come from the same materialisation even if a task is retried.
    """
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: the offsets table is as large as the partition count, not the data.
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    local = F.col("_row") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_offset") + local + 1)
        .drop("_pid", "_row", "_offset")
    )


def with_previous(df: DataFrame, keys: list[str], order_col: str, cols: list[str], bucket: Column) -> DataFrame:
    """``df`` with ``prev_<c>`` for ``order_col`` and each of ``cols``: the values of the previous
    row of the same key in ``order_col`` order (NULL for a key's first row).

    A plain ``lag`` over ``partitionBy(keys)`` sorts all rows of a key in one task. Here a key's
    rows are cut into ranges by ``bucket`` (for example ``batch_id div 100000``); each range is
    ordered in its own task, and the first row of a range takes the last row of the nearest
    earlier non-empty range. That carry step works on one row per range, not per row. ``order_col``
    must be unique within a key; NULL is a key like any other.
    """
    tracked = [order_col] + [c for c in cols if c != order_col]
    # A struct is never NULL, so plain equality finds NULL keys too, and the join uses the
    # partitioning that the ordering made.
    staged = df.withColumn("_key", F.struct(*keys)).withColumn("_bucket", bucket)
    within = Window.partitionBy("_key", "_bucket").orderBy(order_col)
    staged = staged.select("*", *[F.lag(c).over(within).alias(f"_lag_{c}") for c in tracked])
    last = staged.groupBy("_key", "_bucket").agg(F.max_by(F.struct(*tracked), order_col).alias("_last"))
    ranges = Window.partitionBy("_key").orderBy("_bucket")
    carry = last.select("_key", "_bucket", F.lag("_last").over(ranges).alias("_carry"))
    first_in_range = F.col(f"_s._lag_{order_col}").isNull()
    s, c = staged.alias("_s"), carry.alias("_c")
    cond = (F.col("_s._bucket") == F.col("_c._bucket")) & (F.col("_s._key") == F.col("_c._key"))
    return s.join(c, cond, "left").select(
        *[F.col(f"_s.{name}").alias(name) for name in df.columns],
        *[F.when(first_in_range, F.col(f"_c._carry.{t}")).otherwise(F.col(f"_s._lag_{t}")).alias(f"prev_{t}")
          for t in tracked],
    )


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """``df`` with ``out_col`` = sum of ``value_col`` over all rows up to and including this one
    in ``order_col`` order (``order_col`` unique).

    A range-partitioned sort, a running sum inside each partition, and the totals of all
    earlier partitions added as an offset: no window without a partition key. The sorted
    rows are checkpointed so partition totals and rows come from one materialisation.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(order_col).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    totals = ordered.groupBy("_pid").agg(F.sum(value_col).alias("_t"))
    # One row per partition: the offsets table is as large as the partition count.
    offsets = totals.select(
        "_pid", F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset")
    ).fillna(0, ["_offset"])
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.col("_offset") + F.sum(value_col).over(within))
        .drop("_pid", "_offset")
    )


def with_session(spans: DataFrame, keys: list[str], gap_ms: int, session_col: str = "_session") -> DataFrame:
    """``spans`` (``first_ts`` to ``last_ts``) with the number of the session that each belongs to: one
    that begins more than ``gap_ms`` after all earlier ones of its key have ended opens a new session.

    A key's spans are ordered in one task, so join what a busy key has day by day first; sessions of
    days are spans again."""
    in_order = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    reach = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("first_ts") - F.unix_micros(reach) > 1000 * gap_ms, F.lit(True))
    return spans.withColumn("_opens", opens.cast("int")).withColumn(
        session_col, F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")
