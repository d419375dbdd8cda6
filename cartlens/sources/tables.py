"""The cart tables as Parquet datasets under one root folder.

Only the columns a plan uses are read, and filters reach the Parquet scan;
both follow from building every job as a lazy DataFrame plan over these
readers.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("cart_events", "cart_sheet_exports", "customers", "products")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


@dataclass(frozen=True)
class CartTables:
    """Lazy handles on the four cart tables under one folder."""

    spark: SparkSession
    root: str

    @property
    def carts(self) -> DataFrame:
        return read_table(self.spark, self.root, "cart_events")

    @property
    def exports(self) -> DataFrame:
        return read_table(self.spark, self.root, "cart_sheet_exports")

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.root, "customers")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.root, "products")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
