"""Where the layers of the lake live.

A lake is one root folder with a subfolder per layer (bronze, silver, gold, marts,
serving) and one table folder per table.  When no root is given, a fresh folder below
the session's checkpoint root is taken, which suits one-off runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake.session import new_folder


class Lake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @classmethod
    def of(cls, spark: SparkSession, lake: "Lake | str | None", name: str) -> "Lake":
        if isinstance(lake, Lake):
            return lake
        return cls(lake if lake else new_folder(spark, name))
