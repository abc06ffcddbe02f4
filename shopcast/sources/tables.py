"""Named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_DAYS_COLUMNS = ["Store", "DayOfWeek", "Date", "Sales", "Customers", "Open", "Promo",
                      "StateHoliday", "SchoolHoliday"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    All times in the tables are UTC, and jobs derive days from them, so the session is set to it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(folder, name))


def store_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_days")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")

