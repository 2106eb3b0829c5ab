"""Generate a small random retail chain dataset dominated by edge cases.

It contains duplicate keys, frequent nulls in every nullable column, dates clustered around the cutoffs, negative
prices and cyclic links. All data, including the malformed CSV lines, is synthetic. Numbers are multiples of 1/8
so that floating-point sums are exact in any order.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from shelfcast.operators.stores import CALENDAR_FIELDS, HOLIDAY_FLAGS
from shelfcast.operators.tree_models import MODEL_FEATURES
from tests.tables import INBOX_HEADER, day, make_workbook
from tests.tables import files as file_rows

STORES = (57, 561, 571, 956, 1354, 1463, 1521, 2000)
CLOSED_STORE, UNKNOWN_STORE = 2000, 9999
ITEMS = (1, 2, 3, 4, 5, 6, 7, 2100000012073)
RARE_ITEMS = (20, 22, 30)
CLASSES = ("Хлеб", "хлеб", "Хлеб ", "Сыр", None)
DOC_IDS = ("0", "7", "007", *(f"d{index}" for index in range(40)), "", None)
PRICES = (100.0, 100.0, 80.0, 92.5, 95.0, 40.0, 0.0, -8.0, None)
QUANTITIES = (0.0, 0.125, 1.0, 3.0, 8.0, 20.0, 64.0, -2.0, None)

MALFORMED_FIELDS = (
    "",
    " ",
    "н/д",
    '"1,5"',
    "-1",
    "0",
    "1e3",
    "+3",
    "7.",
    ".5",
    '"',
    "9" * 25,
    "2022-02-30",
    "2022-9-1",
)
MALFORMED_PATHS = (
    "check/x/a.csv",
    "check/57/a.csv.tmp",
    "check/57/more/a.csv",
    "stock//a.csv",
    "provider/57/insert/2022-02-30 10:00:00.000000.csv",
    "provider/57/insert/2022-02-03 10:00:00.csv",
    "predictions/57.csv",
    f"markdown/{'9' * 25}/a.csv",
    "checks/57/a.csv",
    "loose.txt",
)


class EdgeCaseDataGenerator:
    """Seeded test data generator; `tables()` returns reproducible rows for every input table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        row_factories = {
            "daily_sales": (self.sale, 6000),
            "stock_levels": (self.stock_count, 9000),
            "price_history": (self.price_record, 500),
            "assortment": (self.listing, 160),
            "item_links": (self.catalog_link, 90),
            "promo_docs": (self.document, 700),
            "promo_calendar": (self.calendar_day, 2500),
            "past_promos": (self.past_promo, 2200),
            "consumption": (self.use, 1200),
            "write_off_coefs": (self.coefficient, 200),
        }
        tables = {
            name: [make_row() for _ in range(count)]
            for name, (make_row, count) in row_factories.items()
        }
        hot_key = {
            "channel": "till",
            "store_id": 57,
            "item_id": 1,
            "sale_date": day("2022-08-20"),
        }
        tables["daily_sales"] += [self.sale() | hot_key for _ in range(40)]
        # Add sparse items with only a row or two, so that some series have no recent days or no promotion days.
        for name in (
            "daily_sales",
            "promo_calendar",
            "stock_levels",
            "price_history",
            "assortment",
        ):
            tables[name] += [
                row_factories[name][0]() | {"item_id": self.pick(*RARE_ITEMS)}
                for _ in range(60)
            ]
        tables["item_links"] += [
            {"link_kind": "parent", "entity_id": child, "item_id": parent}
            for child, parent in [
                (2, 1),
                (3, 1),
                (3, 5),
                (4, 2),
                (6, 6),
                (20, 21),
                (21, 20),
                (22, 20),
                (2, 1),
            ]
        ]
        tables |= {
            "stores": [self.store(store) for store in STORES],
            "landing_files": self.landing_files(),
        }
        models = [self.model(store) for store in (*STORES[1:], UNKNOWN_STORE)]
        models[0]["trees"][0]["leaves"].pop()
        return tables | {"feed_files": self.feed_files(), "forecast_models": models}

    def pick(self, *options):
        return self.random.choice(options)

    def near(self, *dates: str, spread: int = 9) -> date:
        return day(self.pick(*dates)) + timedelta(
            days=self.random.randint(-spread, spread)
        )

    def trading_day(self) -> date:
        return self.near(
            "2021-03-12", "2022-03-09", "2022-07-25", "2022-08-12", "2022-08-29"
        )

    def series(self, *extra_item_ids) -> dict:
        return {
            "store_id": self.pick(*STORES, UNKNOWN_STORE),
            "item_id": self.pick(*ITEMS, *extra_item_ids),
        }

    def prices(self) -> dict:
        return {"price_before": self.pick(*PRICES), "price_promo": self.pick(*PRICES)}

    def store(self, store: int) -> dict:
        holidays = [
            {"cal_date": self.pick(None, *[self.trading_day()] * 9)}
            | {
                name: self.pick(0, 0, 0, 0, 1, 2, None)
                for name in (*CALENDAR_FIELDS, *HOLIDAY_FLAGS)
            }
            for _ in range(150)
        ]
        weather = [
            {
                "obs_date": self.pick(None, *[self.trading_day()] * 9),
                "temp_c": self.pick(*QUANTITIES),
                "precip_mm": 0.5,
            }
            for _ in range(150)
        ]
        season_curve = [
            {
                "item_class": self.pick(*CLASSES),
                "dayofyear": day_of_year,
                "y": self.pick(*PRICES),
            }
            for day_of_year in self.random.choices([None, *range(6, 367, 5)], k=900)
        ]
        return {
            "store_id": store,
            "city": self.pick("Север", "Север", "Юг", None),
            "store_format": self.pick("Гурме", "Формат-1", None),
            "planning_pos": None if store == 561 else self.pick(1, 2, 3),
            "forecast_on": store not in (561, 1521),
            "holidays": self.pick(None, [], *[[None, *holidays]] * 6),
            "weather": self.pick(None, weather, weather),
            "season_curve": season_curve,
        }

    def sale(self) -> dict:
        row = self.series(0, -1) | {"sale_date": self.trading_day()}
        if row["store_id"] == CLOSED_STORE:
            row["sale_date"] = self.near("2021-03-12")
        elif row["item_id"] in (1, 3) and row["store_id"] % 2:
            row["sale_date"] = self.near("2022-08-12", "2022-08-29")
        return row | {
            "channel": self.pick(
                "till", "till", "till", "till", "markdown", "online", "Till"
            ),
            "qty": self.pick(*QUANTITIES),
            "price_base": self.pick(*PRICES),
            "sum_total": self.pick(*PRICES),
            "loaded_at": datetime.fromordinal(row["sale_date"].toordinal())
            + timedelta(hours=self.pick(20, 47, 48)),
        }

    def stock_count(self) -> dict:
        return self.series() | {
            "stock_date": self.trading_day(),
            "stock_qty": self.pick(*QUANTITIES, *[5.0] * 25),
        }

    def price_record(self) -> dict:
        price_fields = {
            "price": self.pick(*PRICES),
            "price_code": self.pick(1, 2, 3, 3, None),
        }
        return self.series() | price_fields | {"price_date": self.trading_day()}

    def listing(self) -> dict:
        return self.series(8) | {
            "edition": self.pick("known", "known", "current", "current", "draft"),
            "item_class": self.pick(*CLASSES),
            "item_name": self.pick(
                'Сыр "Луч", 45%',
                " с краю ",
                "a\\b\\",
                "две\r\nстроки\n",
                "null",
                '"',
                "",
                None,
            ),
            "first_seen": self.pick(None, self.trading_day(), self.trading_day()),
        }

    def catalog_link(self) -> dict:
        return {
            "link_kind": "catalog",
            "store_id": self.pick(*STORES[:6], None),
            "entity_id": self.pick(*ITEMS[:6]),
            "item_id": self.pick(*ITEMS),
            "catalog_type": self.pick(1, 1, 1, 1, 1, 1, 2, None),
            "replacement_coeff": self.pick(0.25, 0.5, 1.0, 2.0, 4.0, 0.0, None),
        }

    def document(self) -> dict:
        start_date = self.near("2022-08-29")
        edge_case_dates = (
            "1969-12-31 23:59:59.999999999",
            "уточняется",
            "2022-02-30",
            "2022-9-1",
            "2022",
            "",
            None,
        )
        row = (
            self.series(-1, None)
            | self.prices()
            | {"feed": self.pick("legacy", "current", "inbox", "other")}
        )
        if row["feed"] == "inbox" and row["store_id"] == 57:
            row["feed"] = "current"
        return row | {
            "batch_no": self.pick(1, 2, 5, None),
            "promo_label": self.pick(
                "1+1", "удар", "Удар", "Хаммер", " по карте", 'a;"b"', "", None
            ),
            "promo_code": self.pick(1, 2, 5, 12, 28, 99, None),
            "begin_text": self.pick(
                self.pick(*edge_case_dates),
                *[f"{start_date}", f"{start_date} 00:00:00"] * 3,
            ),
            "date_end": self.pick(
                None, *(start_date + timedelta(days=days) for days in range(-2, 16))
            ),
            "doc_id": self.pick(*DOC_IDS[1:15], None),
        }

    def calendar_day(self) -> dict:
        promo_fields = {
            "promo_type": self.pick(0, 1, 5, 5, 28, None),
            "promo_day": self.pick(1, 2, 3, 4, 5, 9),
        }
        key_fields = {"promo_date": self.trading_day(), "doc_id": self.pick(*DOC_IDS)}
        return self.series(0, -1, None) | self.prices() | promo_fields | key_fields

    def past_promo(self) -> dict:
        start_dates = (
            "2018-01-15",
            "2018-01-16",
            "2018-12-20",
            "2019-04-16",
            "2019-09-01",
            "2020-01-01",
            "2020-09-02",
        )
        row = self.series(9) | {"date_begin": day(self.pick(*start_dates))}
        has_no_sales = row["item_id"] == 5 or (
            row["item_id"],
            row["date_begin"].year,
        ) == (4, 2020)
        return row | {
            "date_end": row["date_begin"] + timedelta(days=self.pick(3, 7)),
            "promo_type": self.pick(0, 1, 5),
            "qty_mean": (
                0.0
                if has_no_sales or row["store_id"] == 956
                else self.pick(*QUANTITIES[:-1])
            ),
            "price_before": self.pick(100.0, 100.0, 128.0, 0.0, None),
            "price_promo": self.pick(*PRICES),
        }

    def use(self) -> dict:
        return self.series() | {
            "use_date": self.near("2022-08-10", "2022-08-30"),
            "qty": self.pick(*QUANTITIES, 50000.0, 50000.5),
            "entity_type": self.pick(1, 1, 2, 2, 3, None),
            "operation_code": self.pick(1, 1, 2, 3, None),
        }

    def coefficient(self) -> dict:
        row = self.series()
        is_recent = row["store_id"] != CLOSED_STORE
        snapshot_date = self.near("2022-08-15" if is_recent else "2022-08-01", spread=5)
        return row | {
            "coef_date": snapshot_date,
            "coef": self.pick(0.5, 1.0, 2.0, 3.0, 0.0, None, None),
        }

    def landing_files(self) -> list[dict]:
        columns_by_feed = {
            "check": ["DateFact", "Item", "Qnty", "PriceBase", "SumTotal"],
            "markdown": ["date", "Item", "normal", "price", "quantity"],
            "online": ["DateFact", "Item", "Qnty"],
            "stock": ["DateEnd", "Item", "StockQuantity"],
            "predictions": ["date", "Item", "prediction"],
        }
        bodies = {
            f"{feed}/{self.pick(*STORES, '057')}/файл {index}.csv": self.csv_body(
                columns, feed != "markdown"
            )
            for feed, columns in columns_by_feed.items()
            for index in range(25)
        }
        for _ in range(90):
            operation = self.pick(
                "insert",
                "insert",
                "delete",
                self.pick("Insert", " a=b % ", "007", "замена"),
            )
            change_date = self.near("2022-07-30", spread=4)
            path = f"provider/{self.pick(57, 571, 1354)}/{operation}/{change_date} {self.pick(10, 23)}:00:00.000001.csv"
            bodies[path] = self.csv_body(["Item", "Supplier", "LeadDays", "Cost"], True)
        bodies |= dict.fromkeys(MALFORMED_PATHS, "Item\n1\n")
        files = [{"file_path": path, "body": body} for path, body in bodies.items()]
        format_names = ("Гурме", "Premium1", "Premium1 Москва", "Все", "гурме", None)
        rows = [
            ["Формат", "Код объекта"],
            *([self.pick(*format_names), self.pick(*STORES)] for _ in range(20)),
        ]
        rows += [["Premium1", 57], ["Premium1 Москва", 57]]
        files.append({"file_path": "formats/a.xlsx", "workbook": make_workbook(rows)})
        files.append(
            {"file_path": "formats/torn.xlsx", "workbook": make_workbook(rows)[:200]}
        )
        self.random.shuffle(files)
        timestamps = (
            datetime(2022, 7, 1),
            datetime(2022, 8, 1),
            datetime(2022, 9, 5, 12),
            datetime(2022, 9, 5, 12, 0, 1),
        )
        return [
            file | {"modified_at": self.pick(timestamps[0], *timestamps)}
            for file in files
        ]

    def model(self, store: int) -> dict:
        def make_tree(depth: int) -> dict:
            borders = (0.11, 3.01, 9.01)
            splits = [
                {"feature": self.pick(*MODEL_FEATURES), "border": self.pick(*borders)}
                for _ in range(depth)
            ]
            return {
                "splits": splits,
                "leaves": [self.pick(-2.0, 0.125, 0.5, 1.0) for _ in range(2**depth)],
            }

        return {
            "store_id": store,
            "bias": 1.0,
            "trees": [make_tree(self.pick(0, 1, 3, 5)) for _ in range(8)],
        }

    def feed_files(self) -> list[dict]:
        columns_by_feed = {
            "online": ["DateFact", "Item", "Qnty"],
            "price_history": ["date", "Item", "price", "code"],
            "consumption": ["DateFact", "Item", "Qnty", "Type", "CodeOperation"],
            "write_off_history": ["date", "item_id", "coef"],
        }
        bodies = {
            f"{feed}/{self.pick(*STORES, 'x')}/{index}.csv": self.csv_body(
                columns, feed != "price_history"
            )
            for feed, columns in columns_by_feed.items()
            for index in range(25)
        }
        for feed in ("legacy", "current", "inbox"):
            bodies |= {
                f"promo_{feed}/{name}.csv": self.promo_body(feed)
                for name in ("a", "b", "c", "old/d")
            }
        return self.random.sample(file_rows(bodies), len(bodies))

    def promo_body(self, feed: str) -> str:
        lines = [INBOX_HEADER] if feed == "inbox" else []
        for _ in range(30):
            store = self.pick(*STORES[: 4 if feed == "inbox" else None], "1463.0", 9999)
            item = self.pick(*ITEMS, -1)
            dates = [self.near("2022-08-20", spread=3), self.near("2022-08-29")]
            prices = [self.pick(*PRICES[:-1]), self.pick(*PRICES[:-1])]
            fields = [
                store,
                item,
                self.pick(2, "12.0", 28, 99),
                *dates,
                *prices,
                self.pick(*DOC_IDS[:-1]),
            ]
            if feed == "legacy":
                fields = [
                    self.pick("удар", " удар", '"1+1"', '"a;b"'),
                    *dates,
                    item,
                    store,
                    *prices,
                ]
            fields = [
                self.pick(*[str(field)] * 20, self.pick(*MALFORMED_FIELDS))
                for field in fields
            ]
            lines.append(
                (";" if feed == "legacy" else ",").join(
                    fields + ["today"] * (feed == "current")
                )
            )
        return self.pick("\n", "\r\n").join(lines)

    def csv_body(self, columns: list[str], has_header: bool) -> str | None:
        if has_header:
            columns = self.random.sample(
                [*columns, "Note"], len(columns) + self.pick(0, 1, 1)
            )
        lines = (
            [",".join(self.pick(name, name, f'"{name}"') for name in columns)]
            if has_header
            else []
        )
        for _ in range(self.random.randint(0, 12)):
            fields = [self.csv_field(name) for name in columns]
            lines.append(
                ",".join(self.pick(*[fields] * 12, fields[1:], [*fields, ""], []))
            )
        line_ending = self.pick("\n", "\r\n")
        return self.pick(
            None, "", *[line_ending.join(lines) + self.pick("", line_ending)] * 12
        )

    def csv_field(self, name: str) -> str:
        if self.random.random() < 0.08:
            return self.pick(*MALFORMED_FIELDS)
        if name in ("Supplier", "Note"):
            return self.pick(
                "Луч", " луч ", '"ООО ""Луч"", опт"', f'"{"да, " * 3000}"', '""', ""
            )
        if name in ("code", "Type", "CodeOperation"):
            value = self.pick("1", "2", "1.0", "3.0", "")
        elif name in ("Item", "item_id"):
            value = (
                f"{self.pick('', '', '0')}{self.pick(*ITEMS)}{self.pick('', '', '.0')}"
            )
        elif name.lower().startswith("date"):
            value = str(self.near("2022-08-29"))
        else:
            value = (
                self.pick("3", "14", "")
                if name == "LeadDays"
                else self.pick("2", "0.125", "-1.5", "0", "")
            )
        return self.pick(value, value, f" {value} ", f'"{value}"', f' " {value}" ')
