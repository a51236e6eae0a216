"""Staged feeds as the load jobs receive them, read from one folder of Parquet tables.

Each feed is ``<base>/<name>.parquet``. Reads are lazy: column pruning and
filters reach the Parquet scan through Catalyst.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ("calendar_feed", "shopper_feed", "product_feed", "store_feed",
              "txn_lines", "drop_files", "run_log_events")


@dataclass(frozen=True)
class Feeds:
    """Access to the staged tables under one base folder."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar_feed")

    @property
    def customers(self) -> DataFrame:
        return self.table("shopper_feed")

    @property
    def products(self) -> DataFrame:
        return self.table("product_feed")

    @property
    def stores(self) -> DataFrame:
        return self.table("store_feed")

    @property
    def sales(self) -> DataFrame:
        return self.table("txn_lines")

    @property
    def drop_files(self) -> DataFrame:
        return self.table("drop_files")

    @property
    def run_events(self) -> DataFrame:
        return self.table("run_log_events")
