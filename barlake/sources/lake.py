"""Table definitions for a data lake under a single root path."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.sources import files
from barlake.sources.folders import AdoptedTable
from barlake.sources.table import (
    BUCKET_COLUMN,
    Table,
    buckets_for,
    choose_bucket_count_for_rows,
    read_bucket_count,
)
from barlake.sources.versions import VersionTable

# Maps layer names to external table paths. ``None`` means the layer has no external table.
ExternalTablePaths = Mapping[str, str | None]


class Lake:
    """Bronze (raw), silver (cleaned) and gold (daily and monthly metrics) layers under ``root``.

    ``adopted`` maps layers to read-only external tables that are read instead of the lake's own.

    Alongside bronze, the lake stores the imported bars and feed bars merged into it, plus each
    ticker's last fetch time, so that a rebuild can recombine all three sources.

    ``buckets`` applies to new or rebuilt tables. By default it is sized from an external bronze or
    silver table, falling back to the existing tables' bucket count and then the number of cores.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        adopted: ExternalTablePaths | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.adopted = {layer: path for layer, path in (adopted or {}).items() if path}
        self.buckets = buckets or self._default_buckets()
        partition_cols = (BUCKET_COLUMN, "year")
        self.bronze = self.table(
            "bronze", schemas.BRONZE, sort_by=("ticker",), skewed=True
        )
        self.silver = self.table("silver", schemas.SILVER, partition_by=partition_cols)
        self.gold_daily = self.table(
            "gold/daily", schemas.GOLD_DAILY, partition_by=partition_cols
        )
        self.gold_monthly = self.table(
            "gold/monthly", schemas.GOLD_MONTHLY, sort_by=("ticker", "year", "month")
        )
        self.gold_by_year = self.table(
            "gold/daily_by_year", schemas.GOLD_DAILY, partition_by=("year",)
        )
        self.fetch_times = self.table(
            "accepted/fetches", schemas.FETCH_TIME, sort_by=("ticker",)
        )
        self.imported_bars = self.table("accepted/imports", schemas.BAR)
        self.fed_bars = self.versions("accepted/feed")

    @property
    def layers(self) -> dict[str, Table]:
        """The four managed layers, keyed by name in build order."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold_daily": self.gold_daily,
            "gold_monthly": self.gold_monthly,
        }

    def source(self, layer: str) -> Table | AdoptedTable:
        """Return the layer's external table if configured, otherwise its managed table."""
        managed_table = self.layers[layer]
        path = self.adopted.get(layer)
        return (
            AdoptedTable(self.spark, path, managed_table.schema)
            if path
            else managed_table
        )

    def read(self, layer: str) -> DataFrame:
        """Read a layer with its declared schema, raising if it is missing or incomplete."""
        return self.source(layer).checked().read()

    def read_in_small_splits(self, layer: str) -> DataFrame:
        """Like :meth:`read`, with small splits for jobs that sort or shuffle their entire input."""
        return self.source(layer).checked().in_small_splits().read()

    def read_daily_by_year(self) -> DataFrame:
        """Read daily gold for all-ticker reports, using the compacted copy if it is up to date."""
        version = (
            "gold_daily" not in self.adopted and self.gold_daily.checked().version()
        )
        if version and version == self.gold_by_year.version():
            return self.gold_by_year.checked().read()
        return self.read("gold_daily")

    def for_rebuild(self, source: str) -> "Lake":
        """Return a copy of this lake, increasing the bucket count if the ``source`` layer needs it.

        Raises if rebuilding the layers downstream of ``source`` would overwrite an external table.
        """
        self.check_rebuild(source)
        buckets_by_size = buckets_for(self.spark, self.source(source).path)
        buckets = max(
            self.buckets,
            buckets_by_size,
            choose_bucket_count_for_rows(self.read(source)),
        )
        return Lake(self.spark, self.root, buckets, self.adopted)

    def check_rebuild(self, source: str) -> None:
        """Raise if rebuilding the layers downstream of ``source`` would overwrite its folder."""
        layer_names = list(self.layers)
        path = self.source(source).path
        for layer in layer_names[layer_names.index(source) + 1 :]:
            if files.paths_overlap(self.spark, path, self.layers[layer].path):
                raise ValueError(f"{path} would be overwritten by the lake's {layer}")

    def table(self, name: str, schema: StructType, **layout) -> Table:
        """Return the table in the subfolder ``name``, forwarding ``layout`` to :class:`Table`."""
        return Table(self.spark, f"{self.root}/{name}", schema, self.buckets, **layout)

    def versions(self, name: str) -> VersionTable:
        """Return the table of latest bar versions in the subfolder ``name``."""
        return VersionTable(self.spark, f"{self.root}/{name}")

    def _default_buckets(self) -> int:
        if path := self.adopted.get("bronze") or self.adopted.get("silver"):
            return buckets_for(self.spark, path)
        return (
            read_bucket_count(self.spark, f"{self.root}/silver")
            or read_bucket_count(self.spark, f"{self.root}/bronze")
            or read_bucket_count(self.spark, f"{self.root}/gold/daily")
            or self.spark.sparkContext.defaultParallelism
        )
