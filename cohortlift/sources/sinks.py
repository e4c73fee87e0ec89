"""Writers for scored cohorts, report tables and day-partitioned tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_ordered_csv(df: DataFrame, path: str, order_by: list[Column | str],
                      drop: list[str] | None = None) -> None:
    """Write every row with a header, overwriting, in the given global order,
    leaving out the ``drop`` columns (for example the rank used for ordering).

    ``orderBy`` range-partitions the rows, so part files in name order hold the
    rows in order and no single task gathers the whole table.
    """
    ordered = df.orderBy(*order_by)
    if drop:
        ordered = ordered.drop(*drop)
    ordered.write.mode("overwrite").option("header", True).csv(path)


def write_scores(ranked: DataFrame, out_dir: str, top_pct: float | None = None,
                 rank_col: str = "score_rank") -> str:
    """Write a ranked cohort as CSV with a header, best first, overwriting.

    Without ``top_pct`` every row goes to ``all_predicted_users``; with it only
    the first ``max(1, floor(n * top_pct / 100))`` ranks go to
    ``top_<pct>pct_users``.  Returns the folder written.
    """
    rows = ranked
    name = "all_predicted_users"
    if top_pct is not None:
        n = ranked.agg(F.count(F.lit(1))).scalar()
        cut = F.greatest(F.lit(1), F.floor(n * F.lit(float(top_pct)) / F.lit(100.0)))
        rows = ranked.where(F.col(rank_col) <= cut)
        pct = int(top_pct) if float(top_pct).is_integer() else top_pct
        name = f"top_{pct}pct_users"
    path = f"{out_dir}/{name}"
    write_ordered_csv(rows, path, [rank_col], drop=[rank_col])
    return path


def write_report(tables: dict[str, DataFrame | Callable[[], DataFrame]], out_dir: str, fmt: str = "parquet",
                 order_by: dict[str, list[str]] | None = None) -> None:
    """Write each named report table to ``out_dir/<name>``, overwriting.

    Report tables are aggregates of bounded size (deciles, bands, features), so
    each is written as one ordered file.  The tables are independent small jobs,
    submitted concurrently so they share the cluster instead of queueing; a
    table may be given as a function that builds it, so its building jobs run
    concurrently too.
    """
    def write_one(name: str) -> None:
        table = tables[name]
        if callable(table) and not isinstance(table, DataFrame):
            table = table()
        ordered = table.orderBy(*order_by[name]) if order_by and name in order_by else table
        writer = ordered.coalesce(1).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(f"{out_dir}/{name}")
        else:
            writer.format(fmt).save(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 6))) as pool:
        for future in [pool.submit(write_one, name) for name in tables]:
            future.result()


def spread_by_day(df: DataFrame, day_col: str, *keys: str) -> DataFrame:
    """Range-partition on ``(day, keys)`` before a day-partitioned write.

    Each task then writes few day folders, and a very large day is split over
    several tasks instead of landing whole in one (as hashing on the day would).
    """
    return df.repartitionByRange(F.col(day_col), *[F.col(k) for k in keys])


def write_partitions(df: DataFrame, path: str, partition_col: str, *keys: str,
                     mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_col``; with ``overwrite`` only the
    partitions present in ``df`` are replaced (dynamic partition overwrite)."""
    (spread_by_day(df, partition_col, *keys)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
