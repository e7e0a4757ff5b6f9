"""Small edge-case input tables with ties, nulls, duplicates, hot keys and boundary values.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at
from tvmeasure.functions.delivery import OPTED_OUT_AD_ID
from tvmeasure.sources.schemas import SCHEMAS

NUM_TVS = 90
NUM_CAMPAIGNS = 14
NUM_DEALS = 16

# Report window and lookback boundaries, batch cutoffs, and a daylight saving time transition.
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2023-12-01",
        "2023-12-02",
        "2024-01-01",
        "2024-01-01 10:30",
        "2024-01-08 10:30",
        "2024-01-17",
        "2024-01-31 12:30",
        "2024-03-10 02:30",
    )
]
EXTREME_TIMESTAMPS = [at("0001-01-02"), at("1969-12-31 23:59:30.5"), at("9999-12-01")]
MICROSECOND_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 900_000)]
MINUTE_OFFSETS = [
    timedelta(minutes=n)
    for n in (0, 0, 0, 2, -2, 30, -30, 60, -60, 1440, -1440, -10080)
]
LOAD_DELAYS = [
    timedelta(hours=n) for n in (0, 0, 0, 0, 0, 1, 24, 48, 49, 400, -1, -900)
]
SESSION_DURATIONS = [
    timedelta(seconds=n) for n in (-5, 0, 60, 60.2, 61, 120, 1800, 3600, 86400, 86401)
]
NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "",
    "Größe",
    "\uffee",
    "📺",
    'say "hi", ok',
    "two\nlines",
]
SELLERS = ["86", "186", "ext-86", "88", "", "9", 'q"uote']
APPS = [f"app{n}" for n in range(9)]


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: Sequence[Any], null_rate: float = 0.08) -> Any:
        return None if self.random.random() < null_rate else self.random.choice(values)

    def skewed(self, num_keys: int) -> int:
        """Sample a skewed key: zero a third of the time, otherwise biased toward small values."""
        return (
            0
            if self.random.random() < 1 / 3
            else int(num_keys * self.random.random() ** 2.5)
        )

    def time(self) -> datetime:
        return (
            self.pick(BOUNDARY_TIMESTAMPS, 0)
            + self.pick(MINUTE_OFFSETS, 0)
            + self.pick(MICROSECOND_OFFSETS, 0)
        )

    def feed_row(self, key_prefix: str) -> dict[str, Any]:
        event_ts = self.time()
        return {
            "device_key": self.pick([f"{key_prefix}{self.skewed(NUM_TVS + 5)}"], 0.04),
            "app_id": self.pick([*APPS, "app0", "app0", "app1"]),
            "event_ts": self.pick([event_ts] * 40 + EXTREME_TIMESTAMPS, 0.04),
            "partition_ts": event_ts
            + self.pick(LOAD_DELAYS, 0)
            + self.pick(MICROSECOND_OFFSETS, 0),
            "partition_country": self.pick(["US"] * 6 + ["CA", "us", "US\n"], 0),
        }

    def ad_delivery(self, row_index: int) -> dict[str, Any]:
        tv_id = self.skewed(NUM_TVS + 5)
        campaign_id = self.skewed(NUM_CAMPAIGNS)
        event_ts = self.time()
        audience_id_lists = [[f"A{tv_id}"]] * 8 + [
            [f"A{tv_id}", "A900"],
            [],
            [None, "A901"],
            [""],
        ]
        return {
            "event_id": row_index * 7919 % 10007,
            "event_ts": self.pick([event_ts] * 200 + EXTREME_TIMESTAMPS, 0),
            "partition_ts": event_ts
            + self.pick(LOAD_DELAYS, 0)
            + self.pick(MICROSECOND_OFFSETS, 0),
            "event_kind": self.pick([1] * 8 + [2]),
            "dropped": self.pick([False] * 5 + [True], 0.3),
            "exchange_id": self.pick([6, 9, 9, 9]),
            "seller_id": self.pick(
                SELLERS if campaign_id % 3 == 0 else ["186", "ext-86", "9"]
            ),
            "device_country": self.pick(["US"] * 8 + ["CA", "us", ""]),
            "ad_ids_csv": self.pick(
                [
                    f"ad{tv_id}",
                    f"ad{tv_id},ad3",
                    f" ad{tv_id}",
                    f"AD{tv_id}",
                    "ad70",
                    "",
                ]
            ),
            "audience_ids": self.pick(audience_id_lists),
            "campaign_id": self.pick([campaign_id]),
            "flight_id": self.pick(
                [campaign_id, campaign_id, campaign_id + NUM_CAMPAIGNS, 3, 99]
            ),
            "creative_id": self.pick([campaign_id, campaign_id + 1, 99]),
        }

    def hardware_event(self, _: int) -> dict[str, Any]:
        return {
            **self.feed_row("L"),
            "model_year": self.pick([2019] * 9 + [2020] * 3 + [2021], 0.4),
            "screen_inches": self.pick([32] * 9 + [55] * 3 + [65], 0.4),
            "firmware": self.pick(NAMES, 0.3),
        }

    def app_open(self, _: int) -> dict[str, Any]:
        return self.feed_row("U")

    def app_session(self, _: int) -> dict[str, Any]:
        row = self.feed_row("L")
        end_ts = (row["event_ts"] or self.time()) + self.pick(SESSION_DURATIONS, 0)
        country = self.pick(["US", "CA"])
        return {
            **row,
            "start_ts": row["event_ts"],
            "end_ts": self.pick([end_ts]),
            "country": country,
        }

    def identity_map(self, row_index: int) -> dict[str, Any]:
        tv_id = row_index // 2 % NUM_TVS
        is_uppercase = row_index % 2
        owner_id = (
            tv_id
            if row_index < 2 * NUM_TVS
            else self.pick([tv_id + 1, tv_id + 1, 0], 0)
        )
        return {
            "device_id": self.pick(
                [f"TV{tv_id}" if is_uppercase else f"tv{tv_id}"], 0.03
            ),
            "device_key": self.pick(
                [f"U{tv_id}" if is_uppercase else f"L{tv_id}"], 0.03
            ),
            "ad_id": self.pick([f"ad{owner_id}"] * 20 + ["", OPTED_OUT_AD_ID], 0.03),
            "audience_id": self.pick([f"A{owner_id}"] * 30 + [""], 0.03),
            "linked_at": self.time(),
        }

    def app_catalog(self, row_index: int) -> dict[str, Any]:
        if row_index < 2:
            return {
                "app_id": APPS[row_index],
                "product_name": "VideoApp",
                "genre": "movies",
            }
        genre = self.pick(["kids", "movies", "Movies", ""], 0.3)
        return {
            "app_id": self.pick(APPS[:-1]),
            "product_name": self.pick(NAMES),
            "genre": genre,
        }

    def opportunity(self, _: int) -> dict[str, Any]:
        deal_id = self.random.randrange(NUM_DEALS)
        valid_refs = [
            f"VAO-{deal_id}",
            f"{deal_id}",
            f" VAO-00{deal_id} ",
            f"VAO-VAO-{deal_id}",
        ]
        invalid_refs = [
            f"vao-{deal_id}",
            f"VAO-{deal_id}\n",
            f"\t{deal_id}",
            f"+{deal_id}",
            "٣",
            "9" * 19,
            "VAO-",
        ]
        return {
            "deal_ref": self.pick(valid_refs * 6 + invalid_refs),
            "crm_campaign_id": self.pick(["crm"] * 6 + ["\uffee", "📺"]),
            "sales_order_id": self.pick([deal_id % 11] * 8 + [3], 0.04),
            "sales_order_name": self.pick(["Order"] * 8 + ["order"]),
            "modified_at": self.pick(
                [at("2023-11-05"), at("2023-11-20"), *BOUNDARY_TIMESTAMPS[:3]], 0.03
            ),
        }

    def sales_order(self, _: int) -> dict[str, Any]:
        valid_zones = [
            "America/New_York",
            "Australia/Adelaide",
            "Etc/GMT+5",
            "US/Pacific",
        ]
        invalid_zones = [
            "america/new_york",
            "Mars/Olympus",
            "EST",
            "+01:00",
            "SystemV/EST5",
            "",
        ]
        return {
            "sales_order_id": self.random.randrange(10),
            "sales_order_name": self.pick(NAMES[:2]),
            "order_start_date": self.pick([date(2023, 12, 1), date(2024, 1, 1)]),
            "order_end_date": self.pick([date(2024, 1, 31), date(2024, 2, 29)]),
            "time_zone": self.pick(valid_zones * 2 + invalid_zones),
            "modified_at": self.pick(BOUNDARY_TIMESTAMPS[:2], 0.2),
        }

    def campaign_attr(self, _: int) -> dict[str, Any]:
        campaign_id = self.random.randrange(NUM_CAMPAIGNS + 3)
        order_id = self.pick([campaign_id % 9] * 6 + [0], 0)
        costs = [
            Decimal(text) for text in ("0", "0.0001", "12.3457", "99999999999999.9999")
        ]
        return {
            "campaign_id": campaign_id,
            "rate_type": self.pick(["CPM", "cpm", "FLAT", "CPCV", "CPM "]),
            "net_unit_cost": self.pick(costs),
            "sales_order_id": self.pick([order_id] * 5 + [77]),
            "line_item_id": self.pick([1, 2, 3]),
            "external_id": self.pick([order_id]),
        }

    def ad_object(self, row_index: int) -> dict[str, Any]:
        object_id = row_index // 3
        kind = ("campaign", "flight", "creative")[row_index % 3]
        return {
            "object_id": object_id if self.random.random() < 0.9 else object_id + 500,
            "object_kind": kind,
            "object_name": self.pick(NAMES),
            "start_ts": self.pick(BOUNDARY_TIMESTAMPS[:4], 0.15),
            "end_ts": self.pick(BOUNDARY_TIMESTAMPS[3:], 0.15),
            "campaign_id": self.pick([object_id % NUM_CAMPAIGNS]),
        }

    def placement_upload(self, row_index: int) -> dict[str, Any]:
        def generate_id_field(value: int) -> str:
            valid_values = [f"{value}"] * 40 + [
                f'"{value}"',
                f"+0{value}",
                "",
                '""',
                str(-(2**63)),
            ]
            return self.pick(
                valid_values * 3
                + [f" {value}", "1.0", "1e3", "９", "9223372036854775808"],
                0,
            )

        def generate_timestamp_field(day: str) -> str:
            invalid_values = [
                "2024-02-30",
                f"{day} 24:00:00",
                f"{day}T00:00:00",
                "2024-1-1",
                "0000-01-01",
            ]
            return self.pick(
                [day, f"{day} 10:30:00", f'"{day}"', ""] * 20 + invalid_values, 0
            )

        def generate_name_field() -> str:
            valid_values = ["plain", " padded ", '"a, ""b"""', '""""', '"x\r\ny"']
            valid_values += ["\\", '"\\"', "#", "", '""']
            edge_cases = [
                "📺" * 556,
                "📺" * 557,
                'mid"quote',
                '"open',
                '"shut" ',
                "a,b",
                "bare\nbreak",
            ]
            return self.pick(valid_values * 12 + edge_cases, 0)

        campaign_id = self.skewed(NUM_CAMPAIGNS)
        fields = [
            generate_id_field(self.pick([campaign_id % 9, 0], 0)),
            generate_name_field(),
        ]
        fields += [
            generate_timestamp_field("2024-01-01"),
            generate_timestamp_field("2024-01-17"),
        ]
        fields += [
            field
            for _ in range(3)
            for field in (generate_name_field(), generate_id_field(campaign_id))
        ]
        upload_id = row_index // 30
        return {
            "upload_id": upload_id,
            "line_no": row_index % 30 + 1,
            "uploaded_at": BOUNDARY_TIMESTAMPS[upload_id * 3 % 4],
            "line_text": self.pick(
                [",".join(fields)] * 20 + ["", " ", "," * 9, "," * 8], 0
            ),
        }

    def run_event(self, row_index: int) -> dict[str, Any]:
        headers = ["{}", '{"a": "1", "a": "2", "A": "3"}']
        headers += ['{"a": 1}', "[]", "{'a': 'b'}", "", "{} x"]
        bodies = ["null", " 1e400 ", '"\\ud83d"', '{"a": [1, 2.50]}']
        bodies += ["NaN", "", "01", "[1,]", "1 2"]
        return {
            "run_id": self.skewed(40) * 5 - 10,
            "step": row_index * 7919 % 10007 - 5000,
            "task_name": self.pick([*NAMES, "100%s"], 0),
            "logged_at": self.time(),
            "message": self.pick([*NAMES, "a => b"], 0.2),
            "error_code": self.pick([0, -7, 12], 0.93),
            "error_message": self.pick([*NAMES, "C:\\drop\t\x01"], 0.3),
            "alert_headers": self.pick(headers + headers[:2] * 3, 0.7),
            "alert_body": self.pick(bodies, 0.5),
        }

    def line_item_goal(self, row_index: int) -> dict[str, Any]:
        dates = [
            date(2023, 12, 1),
            date(2024, 1, 1),
            date(2024, 1, 16),
            date(2024, 1, 17),
        ]
        return {
            "line_item_id": row_index % 9,
            "revision": row_index // 9 + 1,
            "booked_impressions": self.pick([-1, 0, 10, 1000, 7]),
            "start_date": self.pick(dates),
            "end_date": self.pick([*dates[1:], date(2024, 3, 1)]),
        }


ROW_COUNTS = {
    "ad_delivery": 1500,
    "hardware_event": 300,
    "app_open": 400,
    "app_session": 1400,
    "identity_map": 2 * NUM_TVS + 40,
    "app_catalog": 16,
    "opportunity": 120,
    "sales_order": 35,
    "campaign_attr": 45,
    "ad_object": 60,
    "placement_upload": 361,
    "run_event": 400,
    "line_item_goal": 22,
}


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for every table in random order, adding exact duplicates where allowed."""
    generator, rows_by_table = _RowGenerator(seed), {}
    for table_name, row_count in ROW_COUNTS.items():
        rows = [
            getattr(generator, table_name)(row_index) for row_index in range(row_count)
        ]
        if table_name not in ("ad_object", "placement_upload"):
            rows += generator.random.choices(rows, k=row_count // 10) + rows[:1] * (
                row_count // 4
            )
        generator.random.shuffle(rows)
        rows_by_table[table_name] = rows
    return rows_by_table


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[dict[str, Any]]]
) -> str:
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
