"""Ordered numbering and top-k without funnelling a whole group through one task.

A plain ``row_number()`` over ``partitionBy(day)`` sorts each day's rows in a single task. For
key lists of a whole catalogue that task is the bottleneck, so :func:`number_rows` numbers rows
with a range-partitioned sort instead:

1. range-partition and sort by (group, order) over many tasks, and tag each row with its task
   and its place in that task's sorted run (``monotonically_increasing_id``);
2. count the rows of every (task, group) run: a table of at most ``tasks + groups`` rows;
3. a running sum over that small table gives each run's offset, which is joined back.

The sorted, tagged rows are checkpointed so the counts and the join see the same partitioning
even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.workspace import checkpoint_root


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position``, 1-based, within each group in the given total order.

    Equal rows take consecutive positions in either order. Groups may be huge: no group is
    ever held in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The tie-breaker lets the range partitioner split a run of equal keys (a hot app id, or the
    # NULL ids) over several tasks; equal rows may take their consecutive places in any order.
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + order + [F.col("_tie").asc()]
    tagged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .drop("_tie")
    )
    # Reliable checkpoint (shared storage): the counts and the join below read the same rows.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)

    runs = tagged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    r = runs.alias("r")
    t = tagged.alias("t")
    cond = reduce(
        lambda a, b: a & b,
        [F.col("t._part") == F.col("r._part")] + [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in group_cols],
    )
    joined = t.join(r, cond)
    position = F.col("r._before") + (F.col("t._row") - F.col("r._first")) + F.lit(1)
    keep = [F.col(f"t.{c}") for c in df.columns]
    return joined.select(*keep, position.alias(position_col))


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given total order, numbered from 1.

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows per task before the shuffle
    (a partial window group limit), so only ``k`` rows per group and task move.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
