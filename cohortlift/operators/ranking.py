"""Exact ranks, deciles and top slices of a scored cohort.

A global ``row_number()`` window has no partition key, so Spark would sort the
whole cohort in one task.  Ranks here are computed the way a distributed sort
numbers its output instead:

1. range-partition the rows on the full sort key (score, then the row key, so
   even one huge tie group spreads over many partitions) and sort each partition;
2. number rows inside each partition (adaptive execution may first merge
   neighbouring ranges, which keeps them in order) and pin that layout with a reliable
   checkpoint (range bounds are sampled, so two evaluations could cut the rows
   differently);
3. count rows per partition (at most one row per partition and group), turn the
   counts into offsets, and add each partition's offset to its local numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.session import shared_dir

_PID = "__rank_pid"
_SEQ = "__rank_seq"
_FIRST = "__rank_first"
_CNT = "__rank_cnt"
_OFF = "__rank_off"
_PID2 = "__rank_pid_of"
_TOTAL = "__rank_total"


def _order_exprs(score_col: str, tie_cols: Sequence[str], ascending: bool) -> list[Column]:
    """The order of a ranking. A missing score has no place in it and stops the job."""
    missing = F.col(score_col).isNull() | F.isnan(score_col)
    score = F.when(missing, F.raise_error(F.lit(f"{score_col} is missing in rows to rank")).cast("double")).otherwise(F.col(score_col))
    return [score.asc() if ascending else score.desc(), *[F.col(c).asc_nulls_last() for c in tie_cols]]


def rank_rows(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
              rank_col: str = "score_rank", count_col: str | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order_by`` order within each ``partition_by``
    group (the whole table when empty), and optionally the group size ``count_col``.

    The order must be total (end with key columns) for ranks to be reproducible.
    Groups must be few (labels, datasets, days), as their offsets are broadcast.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sort_key = [*(F.col(c).asc_nulls_last() for c in partition_by), *order_by]
    # Without an explicit count, adaptive execution merges neighbouring ranges up
    # to its advisory partition size, so small inputs do not fan out into
    # hundreds of near-empty partitions; merging keeps the ranges in order.
    ranged = (df.repartitionByRange(num_partitions, *sort_key) if num_partitions
              else df.repartitionByRange(*sort_key))
    staged = (ranged
                .sortWithinPartitions(*sort_key)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_SEQ, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    group = {c: f"__rank_g{i}" for i, c in enumerate(partition_by)}
    per_part = staged.groupBy(F.col(_PID).alias(_PID2), *[F.col(c).alias(g) for c, g in group.items()]) \
        .agg(F.min(_SEQ).alias(_FIRST), F.count(F.lit(1)).alias(_CNT))
    gcols = list(group.values())
    before = Window.partitionBy(*gcols).orderBy(_PID2).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(before), F.lit(0)))
    extra = []
    if count_col:
        per_part = per_part.withColumn(_TOTAL, F.sum(_CNT).over(Window.partitionBy(*gcols)))
        extra = [F.col(_TOTAL).alias(count_col)]
    cond = F.col(_PID) == F.col(_PID2)
    for c, g in group.items():
        cond = cond & F.col(c).eqNullSafe(F.col(g))
    # Groups follow each other in the ranges, so there are fewer offsets than partitions and groups together.
    return staged.join(F.broadcast(per_part), cond).select(
        *[F.col(c) for c in df.columns],
        (F.col(_SEQ) - F.col(_FIRST) + 1 + F.col(_OFF)).alias(rank_col), *extra)


def running_counts(df: DataFrame, order_by: Sequence[Column], count_col: str, partition_by: Sequence[str] = (),
                   before_col: str = "rows_before", total_col: str = "rows_total") -> DataFrame:
    """For rows that each stand for ``count_col`` equal ones: how many come before
    them in ``order_by`` order, and how many their ``partition_by`` group has.

    Meant for counts per distinct value, so that a value which most rows share is
    one row here.  Groups must be few (features, not users): one offset for each
    range partition and group is broadcast.
    """
    shared_dir(df.sparkSession)
    sort_key = [*(F.col(c).asc_nulls_last() for c in partition_by), *order_by]
    staged = df.repartitionByRange(*sort_key).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    group = {c: f"__rank_g{i}" for i, c in enumerate(partition_by)}
    per_part = staged.groupBy(F.col(_PID).alias(_PID2), *[F.col(c).alias(g) for c, g in group.items()]) \
        .agg(F.sum(count_col).alias(_CNT))
    whole = Window.partitionBy(*group.values())
    earlier = whole.orderBy(_PID2).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumns({_OFF: F.coalesce(F.sum(_CNT).over(earlier), F.lit(0)),
                                     _TOTAL: F.sum(_CNT).over(whole)})
    cond = F.col(_PID) == F.col(_PID2)
    for c, g in group.items():
        cond = cond & F.col(c).eqNullSafe(F.col(g))
    inside = Window.partitionBy(_PID, *partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (staged.withColumn(_SEQ, F.coalesce(F.sum(count_col).over(inside), F.lit(0)))
            .join(F.broadcast(per_part), cond)
            .select(*[F.col(c) for c in df.columns], (F.col(_SEQ) + F.col(_OFF)).alias(before_col),
                    F.col(_TOTAL).alias(total_col)))


def decile_expr(rank: Column, n: Column) -> Column:
    """Decile 1..10 from rank r of n, cutting the ranks at quantiles.

    The edges are ``1 + k(n-1)/10`` and bins are right-closed, which in integers is
    ``max(1, (10(r-1) + n - 2) div (n-1))``; a single row is decile 1.  This is not
    ``ntile(10)``: for 13 rows the bins hold 2,1,1,1,2,1,1,1,1,2 rows.
    """
    raw = F.floor(F.try_divide((F.lit(10) * (rank - 1) + n - 2).cast("double"), (n - 1).cast("double")))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def add_rank_and_decile(df: DataFrame, score_col: str = "propensity_score",
                        tie_cols: Sequence[str] = ("user_id", "cohort_recharge_date"),
                        partition_by: Sequence[str] = (), rank_col: str = "score_rank",
                        count_col: str = "__n") -> DataFrame:
    """Rank rows by score descending (ties by ``tie_cols``) and add ``score_decile``.

    Keeps ``rank_col`` and the group size ``count_col``.
    """
    ranked = rank_rows(df, _order_exprs(score_col, tie_cols, False), partition_by,
                       rank_col=rank_col, count_col=count_col)
    return ranked.withColumn("score_decile", decile_expr(F.col(rank_col), F.col(count_col)))


def score_rank(df: DataFrame, score_col: str = "propensity_score",
               tie_cols: Sequence[str] = ("user_id", "cohort_recharge_date")) -> DataFrame:
    """Unique rank 1..n by score descending, ties by the key columns ascending."""
    return rank_rows(df, _order_exprs(score_col, tie_cols, False), rank_col="score_rank")


def score_deciles(df: DataFrame, score_col: str = "propensity_score",
                  tie_cols: Sequence[str] = ("user_id", "cohort_recharge_date"),
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``score_decile`` (1 = best) to every row; deciles are relative to the
    rows given (or to each ``partition_by`` group)."""
    out = add_rank_and_decile(df, score_col, tie_cols, partition_by)
    return out.drop("score_rank", "__n")


def top_slice_size(n: Column, pct: float) -> Column:
    """``max(1, floor(n * pct / 100))`` rows for a non-empty cohort."""
    if float(pct).is_integer():
        cut = F.floor((n * F.lit(int(pct))) / F.lit(100))
    else:
        cut = F.floor(n * F.lit(float(pct)) / F.lit(100.0))
    return F.greatest(F.lit(1), cut)


def top_percent(df: DataFrame, pct: float = 10, score_col: str = "propensity_score",
                tie_cols: Sequence[str] = ("user_id", "cohort_recharge_date")) -> DataFrame:
    """The best ``max(1, floor(n * pct / 100))`` rows with their deciles.

    The slice is a filter on the rank, not a ``limit``, so a large audience is
    never gathered into one task.  With 10% it is not decile 1: it holds
    ``floor(n/10)`` rows where decile 1 holds about ``ceil(n/10)``.
    """
    ranked = add_rank_and_decile(df, score_col, tie_cols)
    return ranked.where(F.col("score_rank") <= top_slice_size(F.col("__n"), pct)).drop("__n")


def ranked_users(df: DataFrame, score_col: str = "propensity_score",
                 tie_cols: Sequence[str] = ("user_id", "cohort_recharge_date")) -> DataFrame:
    """The whole scored cohort with ``score_rank`` and ``score_decile``."""
    return add_rank_and_decile(df, score_col, tie_cols).drop("__n")
