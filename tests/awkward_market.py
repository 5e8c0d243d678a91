"""A small synthetic market dataset with edge-case values and skewed keys, for tests."""

import csv
import datetime as dt
import io
import random
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from parcelworks.currencies import SERIES_CURRENCIES
from parcelworks.sources.tables import RENT_INDEX_RECORD_SCHEMA, SCHEMAS

_ARCHIVE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, content string"
)
TABLE_SCHEMAS = {
    **SCHEMAS,
    "rent_index": f"row_id bigint, file_name string, {RENT_INDEX_RECORD_SCHEMA}",
    "valuation_files": _ARCHIVE_SCHEMA,
    "listing_files": _ARCHIVE_SCHEMA,
    "fx_files": "file_id bigint, series_id string, fetched_at timestamp_ntz, content string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

JUNE_START = dt.datetime(2025, 6, 1)
AREA_NAMES = ["Marina", "Marina", " MARINA\t", "ra's al-bay", "Île 1st (jvc)", "حي Two"]
EDGE_CASE_TEXT = [
    None,
    "",
    " \xa0",
    "n/a",
    "none",
    "NULL",
    "Marina  West",
    'say "hi", then\r\nleave',
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -5.0]
EDGE_CASE_AGES = [None, -1, 3650, 3651, 2**40]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "2021-02-30",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-1-5",
    "2024-01-05 10:00:00",
    "2024-01-05 24:00:00",
    "3/4/2024",
    "25/12/2023",
    "04-04-2024",
    "13-1-2024",
    "0000-01-01",
    "1999-12-31",
]


def write_tables(folder, tables):
    """Write lists of dicts as the market's Parquet tables; omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseMarketGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def day(self, start_date, num_days):
        return (start_date + dt.timedelta(self.randrange(num_days))).isoformat()

    def valuation(self):
        area = self.choice([500.0, 750.5, 1000.0, self.uniform(400, 3000)])
        worth = round(area * self.uniform(800, 1200), -2)
        return {
            "procedure_number": self.mostly(
                self.randrange(500), [7, 7, 7, 7, None], 0.4
            ),
            "property_id": self.mostly(self.randrange(300), [1, 1, 1, 1, None], 0.4),
            "instance_date": self.mostly(
                self.day(dt.date(2021, 1, 1), 1700), EDGE_CASE_DATES
            ),
            "row_status_code": self.mostly(
                self.choice(["COMPLETED", "ENTERED", "COMMITTED", " entered\xa0"]),
                EDGE_CASE_TEXT,
            ),
            "property_type_en": self.mostly(
                "Unit", ["Land", " land ", *EDGE_CASE_TEXT], 0.15
            ),
            "property_sub_type_en": self.mostly(
                self.choice(["Flat", "Flat", "Villa", "Office"]),
                [" flat", "Shop", None],
            ),
            "area_name_en": self.mostly(self.choice(AREA_NAMES), EDGE_CASE_TEXT),
            "actual_worth": self.mostly(
                worth, [*EDGE_CASE_NUMBERS, worth * 100, worth / 10], 0.04
            ),
            "actual_area": self.mostly(area, EDGE_CASE_NUMBERS),
            "remarks": self.mostly(
                None, [*EDGE_CASE_TEXT, " padded ", "back\\slash", "é" * 9000], 0.2
            ),
        }

    def listing(self):
        tower = self.mostly(self.randrange(40), [0], 0.35)
        area = 1000.0 + 5 * self.randrange(60) + self.choice([0, 0, 0.5])
        rent = self.choice(
            [91_749.0, 91_750.0, 150_000.0, 1000.0 * self.randrange(60, 900)]
        )
        base_lat, base_lon = [(25.0, 55.0), (-33.0, 179.99), (89.98, -70.0)][tower % 3]
        jitter = self.choice([0, 0, 1e-6, 3e-5]) * self.randrange(9)
        return {
            "address": self.mostly(
                self.choice(["Tower {}", " tower {} "]).format(tower), EDGE_CASE_TEXT
            ),
            "rent": self.mostly(rent, [*EDGE_CASE_NUMBERS, 1e15]),
            "beds": self.mostly(self.choice([0, 2, 2, 3]), [None]),
            "baths": self.mostly(self.randrange(4), [None]),
            "type": self.mostly(
                self.choice(["Apartment", "apartment ", "VILLA"]), EDGE_CASE_TEXT
            ),
            "area_in_sqft": self.mostly(area, EDGE_CASE_NUMBERS),
            "rent_per_sqft": self.mostly(
                round(rent / area, 2), [None, nan, 0.0, -0.0, 2.5, -2.5]
            ),
            "rent_category": self.mostly(
                self.choice(["Low", "medium", "HIGH"]), EDGE_CASE_TEXT
            ),
            "frequency": "Yearly",
            "furnishing": self.mostly(
                self.choice(["Furnished", "unfurnished"]), EDGE_CASE_TEXT
            ),
            "purpose": "for rent",
            "posted_date": self.mostly(
                self.day(dt.date(2023, 1, 1), 950), EDGE_CASE_DATES
            ),
            "age_of_listing_in_days": self.mostly(self.randrange(90), EDGE_CASE_AGES),
            "location": self.mostly(self.choice(AREA_NAMES), EDGE_CASE_TEXT),
            "city": self.mostly("Dubai", [None, None, "dubai", "Elsewhere"], 0.2),
            "latitude": self.mostly(
                base_lat + tower * 4e-4 + jitter, [*EDGE_CASE_NUMBERS, 91.0]
            ),
            "longitude": self.mostly(
                (base_lon + tower * 6e-4 + 180) % 360 - 180, EDGE_CASE_NUMBERS
            ),
        }

    def with_repeats(self, row_factory, count):
        rows = [row_factory()]
        while len(rows) < count:
            rows.append(self.mostly(row_factory(), [rows[0], rows[-1]], 0.2))
        return rows

    def export(self, row_factory, count):
        ids = self.sample(range(-50, 10 * count), count)
        return [
            {"row_id": i, **row}
            for i, row in zip(ids, self.with_repeats(row_factory, count))
        ]

    def changes(self, count):
        def make_change(change_id):
            offset = dt.timedelta(
                hours=24 * self.randrange(70), microseconds=self.randrange(2)
            )
            change_type = self.mostly(
                "upsert", ["delete", "delete", "UPSERT", None], 0.25
            )
            metadata = {
                "change_id": change_id,
                "changed_at": JUNE_START + offset,
                "change_type": change_type,
            }
            return {**metadata, **self.valuation()}

        feed = [make_change(i) for i in range(count)]
        return feed + self.choices(feed, k=count // 10)

    def observations(self):
        rows = []
        for series in [*SERIES_CURRENCIES, "DEALER", "exuseu"]:
            for month in range(2020 * 12, 2025 * 12 + 8):
                rate = round(self.uniform(1, 2), 4)
                obs_date = dt.date(
                    month // 12, month % 12 + 1, self.mostly(1, [15], 0.02)
                )
                for fetch_hour in self.sample(range(5), self.mostly(2, [0, 4], 0.1)):
                    rows.append(
                        (
                            series,
                            obs_date,
                            self.mostly(rate, [*EDGE_CASE_NUMBERS, 3.0]),
                            fetch_hour,
                        )
                    )
        rows += [
            ("HOT", dt.date(2024, 1, 1), self.choice([1.0, 2.0, None]), i)
            for i in range(600)
        ]
        return [
            {
                "series_id": s,
                "obs_date": d,
                "value": v,
                "fetched_at": JUNE_START + dt.timedelta(hours=h),
            }
            for s, d, v, h in rows + self.choices(rows, k=50)
        ]

    def index_lines(self):
        def make_record(row_id):
            year = self.randrange(2021, 2026)
            month = self.randrange(1, 13)
            rent = 5000 + row_id
            file_name = self.choice(["apartments.csv", "villas.csv"])
            date = f"{month}/1/{year % 100}"
            return {
                "row_id": row_id,
                "file_name": self.mostly(
                    file_name, ["a+b 100%/é.csv.csv", "", "villas"]
                ),
                "date": self.mostly(date, [None, "tbc", "2/30/21", "1/1/2021"]),
                "year": self.mostly(year, [None, 21, 1921]),
                "month": self.mostly("May", EDGE_CASE_TEXT),
                "average_monthly_rent_aed": self.mostly(rent, [None, 0, 2**62]),
                "average_annual_rent_aed": self.mostly(12 * rent, [None, -1, 70_000]),
            }

        return [make_record(i) for i in self.sample(range(1000), 200)]

    def csv_text(self, rows):
        header = self.sample(list(rows[0]), len(rows[0]) - self.randrange(2))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n"]),
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow([name.capitalize() for name in header] + ["branch"])
        for row in rows:
            fields = [
                self.mostly(row[name], ["#N/A", "1,200", "12d"], 0.01)
                for name in header
            ]
            malformed_rows = [[], fields[:3], [*fields, "B1", ""]]
            writer.writerow(self.mostly([*fields, "B1"], malformed_rows, 0.1))
        content = self.choice(["", "\ufeff"]) + buffer.getvalue()
        return self.choice([content, content.rstrip("\r\n")])

    def deliveries(self, row_factory):
        rows = self.with_repeats(row_factory, 200)
        contents = [None, "", "\r\n", "only,a,header"]
        contents += [self.csv_text(self.sample(rows, 40)) for _ in range(10)]
        names = [
            "lost.csv",
            "a b+c%20.csv",
            "sub/é.csv",
            "",
            "_x.csv",
            "lost.csv",
            "a b+c%20.csv",
        ]
        names += [*names[2:5], "ünï=1.csv", "B.csv", "b.csv", "b.csv"]
        self.shuffle(contents)
        return [
            {
                "file_id": 3 * i - 2,
                "file_name": name,
                "received_at": JUNE_START,
                "content": content,
            }
            for i, (name, content) in enumerate(zip(names, contents, strict=True))
        ]

    def downloads(self):
        lines = "2009-12-01,1\n2010-01-01,1.5\n2010-01-01,1.5\n\n2011-02-30,2\n2012-01-01,.\n"
        lines += "2013-01-01,\n2014-01-01,1,2\n2015-01-01,inf\n2016-01-01\n2025-05-01,-2e-1\n2025-0"
        files = [
            ("EXUSEU", f"DATE,EXUSEU\n{lines}"),
            ("EXUSEU", f"\ufeffobservation_date,EXUSEU\n{lines}".replace("\n", "\r\n")),
            ("EXUSUK", f"DATE,EXUSEU\n{lines}"),
            ("EXJPUS", None),
            ("EXCAUS", f"\nDATE,EXCAUS\n{lines}"),
            ("EXSZUS", "DATE,EXSZUS"),
            ("EXINUS", f"DATE,EXINUS,more\n{lines}"),
            ("exchus", f"DATE,exchus\n{lines}"),
        ]
        return [
            {
                "file_id": i,
                "series_id": series,
                "fetched_at": JUNE_START,
                "content": content,
            }
            for i, (series, content) in enumerate(files)
        ]

    def reviews(self, listings, count):
        def make_review(review_id):
            listing = self.mostly(self.choice(listings), listings[:1], 0.3)
            posted_date = (
                "2024-12-15"
                if listing["posted_date"] in EDGE_CASE_DATES
                else listing["posted_date"]
            )
            delay = dt.timedelta(self.mostly(self.uniform(0, 40), [0, 30, 400], 0.3))
            jitter = dt.timedelta(microseconds=self.randint(-1, 1))
            verdict = self.choice(["genuine", "genuine", "bait", "mistyped"])
            return {
                "review_id": review_id,
                "row_id": self.mostly(listing["row_id"], [None, -99]),
                "reviewed_at": dt.datetime.fromisoformat(posted_date) + delay + jitter,
                "verdict": self.mostly(
                    verdict, ["unclear", "Bait", "bait ", None], 0.15
                ),
            }

        return [make_review(i) for i in self.sample(range(10 * count), count)]

    def tables(self):
        market = {
            "valuations": self.export(self.valuation, 2000),
            "valuation_changes": self.changes(900),
            "rental_listings": self.export(self.listing, 1500),
            "fx_observations": self.observations(),
            "rent_index": self.index_lines(),
            "valuation_files": self.deliveries(self.valuation),
            "listing_files": self.deliveries(self.listing),
            "fx_files": self.downloads(),
        }
        return market | {
            "listing_reviews": self.reviews(market["rental_listings"], 900)
        }
