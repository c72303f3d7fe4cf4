"""Top-k and latest-date row selection per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from strikemart.operators.skew import Order, join_lookup


def top_k(
    df: DataFrame, partition_by: Order, order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each map task emits at most `k` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(df: DataFrame, key_cols: Order, order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_k(df, key_cols, order_by, 1, "_place").drop("_place")


def top_k_of_latest_day(
    df: DataFrame, order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows on each ticker's latest `pull_date`, in one pass over `df`."""
    ranked = top_k(df, ["ticker"], [desc("pull_date"), *order_by], k, rank_col)
    latest_date = F.max("pull_date").over(Window.partitionBy("ticker"))
    return (
        ranked.withColumn("_latest", latest_date)
        .filter("pull_date = _latest")
        .drop("_latest")
    )


def latest_days(df: DataFrame, date_col: str = "pull_date") -> DataFrame:
    """Return the latest date for each ticker."""
    return df.groupBy("ticker").agg(F.max(date_col).alias(date_col))


def latest_rows(df: DataFrame, date_col: str = "pull_date") -> DataFrame:
    """Filter to the rows on each ticker's latest date."""
    latest_dates = latest_days(df, date_col).withColumnRenamed(date_col, "_latest")
    joined = join_lookup(df, latest_dates, ["ticker"])
    return joined.filter(col(date_col) == col("_latest")).select(*df.columns)
