"""Path layouts, schemas and validation for the CSV feeds in the drop folders.

Column order and count vary between files of the same feed, and every rejected line must be traceable
to its file and line number. Spark's CSV source supports neither, so each file's text chunks are
parsed and validated here with column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import text
from shelfcast.sources.file_text import read_text_chunks


@dataclass(frozen=True)
class FieldType:
    """A field's parser and the rejection reason to report when parsing fails."""

    parse: Callable[[Column], Column]
    fault: str | None = None
    required: bool = False
    keeps_spaces: bool = False


ITEM = FieldType(text.parse_item_id, "bad_item", required=True)
DATE = FieldType(text.parse_date, "bad_date", required=True)
DECIMAL = FieldType(text.parse_decimal, "bad_number")
COUNT = FieldType(text.parse_count, "bad_number")
CODE = FieldType(text.parse_code, "bad_number")
TEXT = FieldType(lambda value: value)
STORE = FieldType(text.parse_store_id)
TIME = FieldType(text.parse_timestamp)

# A line that fails several checks is rejected for the first failure in this order.
_VALIDATION_ORDER = (ITEM, DATE, DECIMAL, COUNT, CODE)


@dataclass(frozen=True)
class Field:
    """An output column and its header name in the source files."""

    column: str
    kind: FieldType
    header: str | None = None


@dataclass(frozen=True)
class CsvFeed:
    """A feed of files at `<folder>/<store>/<name>.csv`, or at `<folder>/<name>.csv` if `per_store` is false.

    Fields are matched by header name. Without header names, files are headerless and fields are matched by position.
    With `path_fields`, the path below the store has one segment per field instead of an arbitrary file name.
    """

    folder: str
    fields: tuple[Field, ...]
    path_fields: tuple[Field, ...] = ()
    per_store: bool = True
    separator: str = ","

    @property
    def has_header(self) -> bool:
        return self.fields[0].header is not None

    def path_values(self) -> dict[str, Column]:
        """Parse `store_id` and the `path_fields` from `file_path`, or only `file_name` if not `per_store`."""
        if not self.per_store:
            file_name = F.regexp_extract(
                "file_path", rf"\A{self.folder}/([^/]+)\.csv\z", 1
            )
            return {"file_name": F.nullif(file_name, F.lit(""))}
        pattern = (
            rf"\A{self.folder}/([0-9]+)"
            + "/([^/]+)" * max(len(self.path_fields), 1)
            + r"\.csv\z"
        )
        return {
            field.column: field.kind.parse(
                F.regexp_extract("file_path", pattern, group)
            )
            for group, field in enumerate(
                (Field("store_id", STORE), *self.path_fields), 1
            )
        }

    def is_in_folder(self) -> Column:
        return F.col("file_path").startswith(f"{self.folder}/")

    def path_fits(self) -> Column:
        return reduce(
            and_, (value.isNotNull() for value in self.path_values().values())
        )


TILL = CsvFeed(
    "check",
    (
        Field("item_id", ITEM, "Item"),
        Field("sale_date", DATE, "DateFact"),
        Field("qty", DECIMAL, "Qnty"),
        Field("price_base", DECIMAL, "PriceBase"),
        Field("sum_total", DECIMAL, "SumTotal"),
    ),
)
MARKDOWNS = CsvFeed(
    "markdown",
    (
        Field("sale_date", DATE),
        Field("item_id", ITEM),
        Field("price_normal", DECIMAL),
        Field("price", DECIMAL),
        Field("qty", DECIMAL),
    ),
)
ONLINE = CsvFeed(
    "online",
    (
        Field("item_id", ITEM, "Item"),
        Field("sale_date", DATE, "DateFact"),
        Field("qty", DECIMAL, "Qnty"),
    ),
)
STOCK = CsvFeed(
    "stock",
    (
        Field("item_id", ITEM, "Item"),
        Field("stock_date", DATE, "DateEnd"),
        Field("stock_qty", DECIMAL, "StockQuantity"),
    ),
)
PRICE_HISTORY = CsvFeed(
    "price_history",
    (
        Field("price_date", DATE),
        Field("item_id", ITEM),
        Field("price", DECIMAL),
        Field("price_code", CODE),
    ),
)
CONSUMPTION = CsvFeed(
    "consumption",
    (
        Field("item_id", ITEM, "Item"),
        Field("use_date", DATE, "DateFact"),
        Field("qty", DECIMAL, "Qnty"),
        Field("entity_type", CODE, "Type"),
        Field("operation_code", CODE, "CodeOperation"),
    ),
)
WRITE_OFF_COEFS = CsvFeed(
    "write_off_history",
    (
        Field("item_id", ITEM, "item_id"),
        Field("coef_date", DATE, "date"),
        Field("coef", DECIMAL, "coef"),
    ),
)
FORECASTS = CsvFeed(
    "predictions",
    (
        Field("item_id", ITEM, "Item"),
        Field("forecast_date", DATE, "date"),
        Field("prediction", DECIMAL, "prediction"),
    ),
)
SUPPLIER_CHANGES = CsvFeed(
    "provider",
    (
        Field("item_id", ITEM, "Item"),
        Field("supplier", TEXT, "Supplier"),
        Field("lead_days", COUNT, "LeadDays"),
        Field("cost", DECIMAL, "Cost"),
    ),
    path_fields=(Field("operation", TEXT), Field("change_time", TIME)),
)

# Feeds whose rejected lines are quarantined by default.
QUARANTINED_FEEDS = (TILL, MARKDOWNS, STOCK, FORECASTS, SUPPLIER_CHANGES)


def in_feed_folders(*feeds: CsvFeed) -> Column:
    return reduce(or_, (feed.is_in_folder() for feed in feeds))


def feed_files(landing: DataFrame, feed: CsvFeed) -> DataFrame:
    """Return the landing files whose path matches `feed`, with `store_id` and the other values parsed from it."""
    path_columns = feed.path_values()
    return (
        landing.where(feed.is_in_folder())
        .withColumns(path_columns)
        .dropna(subset=list(path_columns))
    )


def read_feed(landing: DataFrame, feed: CsvFeed, *file_columns: str) -> DataFrame:
    """Return one typed row per valid line, with lineage columns and any extra `file_columns` from its file."""
    typed_columns = [
        _parse_field(field, field_index).alias(field.column)
        for field_index, field in enumerate(feed.fields)
    ]
    lineage_columns = (
        "seq",
        "file_path",
        "line_no",
        *feed.path_values(),
        *file_columns,
    )
    return (
        _explode_data_lines(feed_files(landing, feed), [feed])
        .select(
            *lineage_columns,
            _with_pushdown_barrier(
                *typed_columns, _rejection_reason(feed).alias("reason")
            ),
        )
        .where("reason IS NULL")
        .drop("reason")
    )


def refused_lines(
    landing: DataFrame, feeds: Sequence[CsvFeed] = QUARANTINED_FEEDS
) -> DataFrame:
    """Return the lines `read_feed` rejects, with the reason. A file with an invalid path is reported as line 0."""
    files_df = landing.where(in_feed_folders(*feeds))
    is_valid_path = _dispatch_by_feed(feeds, CsvFeed.path_fits)
    return (
        _explode_data_lines(files_df.where(is_valid_path), feeds)
        .select(
            "file_path",
            "line_no",
            _with_pushdown_barrier(
                _dispatch_by_feed(feeds, _rejection_reason).alias("reason")
            ),
            "line",
        )
        .where("reason IS NOT NULL")
        .union(
            files_df.where(~is_valid_path).selectExpr(
                "file_path", "0", "'bad_path'", "NULL"
            )
        )
    )


def _explode_data_lines(files_df: DataFrame, feeds: Sequence[CsvFeed]) -> DataFrame:
    """Return one row per non-empty data line: `line_no`, `line`, `fields`, and the feed's fields as `text_<n>`."""
    (separator,) = {feed.separator for feed in feeds}
    header = F.transform(
        text.split_fields(F.regexp_replace("first_line", r"\r\z", ""), separator),
        text.field_text,
    )
    field_indices = range(max(len(feed.fields) for feed in feeds))
    return (
        read_text_chunks(files_df)
        .withColumn("header", header)
        .withColumn("layout", _dispatch_by_feed(feeds, _detect_layout))
        .select("*", F.posexplode(F.split("text", r"\r?\n")).alias("index", "line"))
        .drop("text", "first_line", "header")
        .withColumn("line_no", F.expr("int(lines_before + index + 1)"))
        .where("line_no > layout.header_lines AND line != ''")
        .withColumn("fields", text.split_fields(F.col("line"), separator))
        .withColumns(
            {
                f"text_{field_index}": _field_at(field_index)
                for field_index in field_indices
            }
        )
        .withColumns(
            {
                f"text_{field_index}": text.field_text(F.col(f"text_{field_index}"))
                for field_index in field_indices
            }
        )
    )


def _detect_layout(feed: CsvFeed) -> Column:
    """Build a struct of a file's `header_lines`, field count (`width`) and feed field `positions` (-1 if missing)."""
    if feed.has_header:
        width = "size(header)"
        positions = [
            f"array_position(header, '{field.header}') - 1" for field in feed.fields
        ]
    else:
        width = len(feed.fields)
        positions = map(str, range(len(feed.fields)))
    positions_sql = f"CAST(array({', '.join(positions)}) AS array<int>)"
    return F.expr(
        f"struct({int(feed.has_header)} AS header_lines, {width} AS width, {positions_sql} AS positions)"
    )


def _field_at(field_index: int) -> Column:
    return F.expr(f"get(fields, get(layout.positions, {field_index}))")


def _parse_field(field: Field, field_index: int) -> Column:
    if field.kind.keeps_spaces:
        return field.kind.parse(
            F.nullif(text.unquote_field(_field_at(field_index)), F.lit(""))
        )
    return field.kind.parse(F.col(f"text_{field_index}"))


def _rejection_reason(feed: CsvFeed) -> Column:
    """Return a line's rejection reason, or null if the line is valid."""
    reason = F.when(F.expr("size(fields) != layout.width"), "field_count")
    for field_type in _VALIDATION_ORDER:
        for field_index, field in enumerate(feed.fields):
            if field.kind is field_type:
                must_parse = F.expr(
                    "true" if field_type.required else f"text_{field_index} IS NOT NULL"
                )
                reason = reason.when(
                    must_parse & _parse_field(field, field_index).isNull(),
                    field_type.fault,
                )
    return reason


def _dispatch_by_feed(
    feeds: Sequence[CsvFeed], build_expr: Callable[[CsvFeed], Column]
) -> Column:
    """Return a CASE expression that selects `build_expr(feed)` based on the folder of each row's file."""
    first, *rest = feeds
    return (
        F.when(first.is_in_folder(), build_expr(first)).otherwise(
            _dispatch_by_feed(rest, build_expr)
        )
        if rest
        else build_expr(first)
    )


def _with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap columns in a generator to block predicate pushdown, which would re-split the line for every field."""
    return F.inline(F.array(F.struct(*columns)))
