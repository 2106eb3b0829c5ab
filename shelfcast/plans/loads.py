"""Incremental ingestion of landing files into an output directory, where they extend later runs' input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.actions import get_max_seq
from shelfcast.operators.consumption import is_plausible_qty
from shelfcast.operators.rows import (
    ARRIVAL_ORDER,
    SERIES_KEYS,
    dedupe_in_ranges,
    dedupe_ordered,
    add_global_row_number,
    select_stores,
    union_by_name,
)
from shelfcast.operators.sales import SALE_DAY_KEYS
from shelfcast.sources import csv_feeds
from shelfcast.sources.csv_feeds import CsvFeed, feed_files, read_feed
from shelfcast.sources.feeds import Feeds
from shelfcast.sources.files import list_store_folders
from shelfcast.storage.intake import IncrementalFileLoad, load_new_files
from shelfcast.storage.saved_table import VersionedTable
from shelfcast.storage.scratch import working_tables
from shelfcast.storage.workspace import Workspace

# Channel-specific columns selected from each sales feed, in addition to the series keys, date and quantity.
_CHANNEL_PROJECTIONS = {
    csv_feeds.TILL: ("'till' AS channel", "price_base", "sum_total"),
    csv_feeds.MARKDOWNS: (
        "'markdown' AS channel",
        "price_normal AS price_base",
        "price * qty AS sum_total",
    ),
    csv_feeds.ONLINE: ("'online' AS channel",),
}
# Tables that keep one record per series and day, mapped to their feed and date column.
_SNAPSHOT_FEEDS = {
    "stock_levels": (csv_feeds.STOCK, "stock_date"),
    "price_history": (csv_feeds.PRICE_HISTORY, "price_date"),
}
# An input table can grow to use any bigint as `seq`, so ingested rows need a wider type to always sort after it.
_AFTER_ALL_ROWS = f"{2**63}BD"
_WIDE_SEQ = "decimal(20, 0)"
# Decimals are slow to sort and compare, so use bigint as long as the table's `seq` stays below this offset.
_LOADED_SEQ_OFFSET = 2**62


class LoadedFeeds(Feeds):
    """Input tables, each unioned with the rows ingested for it from files into `out_dir`.

    Ingested rows sort after all input table rows, including those added after ingestion. If `load_stores` is given,
    only those stores' directories are listed and ingested; other stores' files remain pending for a later run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        load_stores: Sequence[int] | None = None,
    ):
        super().__init__(spark, data_dir)
        self.workspace = Workspace(spark, out_dir)
        self._loading = load_stores

    def table(self, name: str, stores: Sequence[int] | None = None) -> DataFrame:
        input_df = super().table(name, stores)
        loaded_table = self._loaded(name)
        if not loaded_table.exists():
            return input_df
        if name in _SNAPSHOT_FEEDS:
            ingested_df = (
                select_stores(loaded_table.read(), stores)
                .where("from_file")
                .withColumn("seq", F.lit(0))
            )
        else:
            ingested_df = loaded_table.read(stores)
        if "seq" in input_df.columns:
            ingested_df = ingested_df.withColumn("seq", _offset_seq_after(input_df))
        return input_df.union(ingested_df.select(input_df.columns))

    def load_sales(self) -> None:
        """Ingest pending till, markdown and online files. Ingested rows have their own `seq`, starting at 1."""
        columns = super().table("daily_sales").columns
        loaded_table = self._loaded("daily_sales")

        def parse_sales_files(files: DataFrame) -> DataFrame:
            common_exprs = (
                *ARRIVAL_ORDER,
                *SALE_DAY_KEYS,
                "qty",
                "modified_at AS loaded_at",
            )
            channel_dfs = (
                read_feed(files, feed, "modified_at").selectExpr(*common_exprs, *exprs)
                for feed, exprs in _CHANNEL_PROJECTIONS.items()
            )
            max_seq = (
                get_max_seq(loaded_table.read()) if loaded_table.exists() else None
            )
            return add_global_row_number(
                union_by_name(*channel_dfs), ARRIVAL_ORDER, "seq", (max_seq or 0) + 1
            ).select(columns)

        load_new_files(
            loaded_table, self._files_of(*_CHANNEL_PROJECTIONS), parse_sales_files
        )

    def loaded_sales(self) -> DataFrame:
        """Return all sales rows ingested so far, with `seq` offset by the input table's current maximum."""
        max_seq = get_max_seq(super().table("daily_sales"))
        return (
            self._loaded("daily_sales")
            .read()
            .withColumn("seq", F.col("seq") + (max_seq or 0))
        )

    def load_consumption(self) -> DataFrame:
        """Ingest pending production delivery and write-off files, and return all rows ingested so far."""
        return self._load_lines(
            "consumption", csv_feeds.CONSUMPTION, is_plausible_qty()
        )

    def load_coefficients(self) -> DataFrame:
        """Ingest pending write-off coefficient snapshots, and return all rows ingested so far."""
        return self._load_lines(
            "write_off_coefs", csv_feeds.WRITE_OFF_COEFS, F.lit(True)
        )

    def merge_readings(self, name: str) -> DataFrame:
        """Upsert pending stock or price files and new input table rows, keeping one record per series and day.

        File rows take precedence over table rows, then the latest arrival wins. Only days with updates are written.
        """
        (feed, date_col), loaded_table, input_df = (
            _SNAPSHOT_FEEDS[name],
            self._loaded(name),
            super().table(name),
        )
        if loaded_table.position is not None:
            input_df = input_df.where(F.col("seq") > loaded_table.position)
        file_load = IncrementalFileLoad(
            loaded_table, feed_files(self._files_of(feed), feed)
        )
        max_seq = get_max_seq(input_df)
        order_by = [F.desc(column) for column in ("from_file", *ARRIVAL_ORDER)]

        def deduplicate(df: DataFrame) -> DataFrame:
            return dedupe_ordered(df, [*SERIES_KEYS, date_col], *order_by)

        if max_seq is not None or not file_load.is_idle:
            with working_tables(self.spark) as materialize:
                ingested_df = materialize(read_feed(file_load.files, feed)).withColumn(
                    "from_file", F.lit(True)
                )
                updates = union_by_name(
                    input_df.withColumn("from_file", F.lit(False)), ingested_df
                )
                updates = dedupe_in_ranges(
                    updates, [date_col, *SERIES_KEYS], *order_by
                ).withColumn("month", F.trunc(date_col, "month"))
                loaded_table.upsert(
                    updates,
                    [*SERIES_KEYS, date_col],
                    deduplicate,
                    placed=True,
                    position=max_seq,
                    **file_load.receipt(),
                )
        return loaded_table.read()

    def _files_of(self, *feeds: CsvFeed) -> DataFrame:
        return self.files(*(feed.folder for feed in feeds), stores=self._loading)

    def _loaded(self, name: str) -> VersionedTable:
        return self.workspace.table(
            f"loaded_{name}", "month" if name in _SNAPSHOT_FEEDS else "store_id"
        )

    def _load_lines(self, name: str, feed: CsvFeed, is_valid: Column) -> DataFrame:
        loaded_table = self._loaded(name)
        files = feed_files(self._files_of(feed), feed)
        load_new_files(
            loaded_table,
            files,
            lambda new_files: read_feed(new_files, feed).where(is_valid).drop("seq"),
        )
        return loaded_table.read()


def _offset_seq_after(input_df: DataFrame) -> Column:
    """Offset an ingested row's `seq` to sort after `input_df`. File statistics show whether a bigint is enough."""
    if get_max_seq(input_df.where(F.col("seq") >= _LOADED_SEQ_OFFSET)) is None:
        return F.col("seq") + _LOADED_SEQ_OFFSET
    return F.expr(f"{_AFTER_ALL_ROWS} + seq").cast(_WIDE_SEQ)


def get_published_forecast_table(workspace: Workspace) -> VersionedTable:
    """Return the daily run's forecast table: one CSV file per store, in the same layout as the landing files."""
    return workspace.table(
        "forecasts", "store_id", file_format="csv", one_file_each=True
    )


def get_forecast_files(
    feeds: Feeds, published_in: str | None = None, stores: Sequence[int] | None = None
) -> DataFrame:
    """List forecast files for all or selected stores, from the landing zone or a daily run's output directory."""
    if published_in is None:
        return feed_files(
            feeds.landing(csv_feeds.FORECASTS.folder, stores=stores),
            csv_feeds.FORECASTS,
        )
    table = get_published_forecast_table(Workspace(feeds.spark, published_in))
    if not table.exists():
        raise FileNotFoundError(
            f"no daily run has published forecasts in {published_in}"
        )
    files = list_store_folders(
        feeds.spark,
        table.path,
        table.current_folders(stores),
        csv_feeds.FORECASTS.folder,
    )
    return feed_files(files, csv_feeds.FORECASTS)
