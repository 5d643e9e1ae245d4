"""A small synthetic shop dataset with far more data quality issues than real data.

Covers skewed keys, a single row duplicated to fill a third of a table, null join keys on both sides, NaN and
infinite values, timestamps in DST gaps, unparseable strings, long retry chains and unknown statuses.
"""

import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablegate import shop

CONFIG_TABLES = ("quality_rules", "contract_columns", "dataset_catalog")

NAN, INF = float("nan"), float("inf")
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "é",
    "é",
    "📱",
]
EDGE_CASE_NUMBERS = [None, NAN, 0.0, -0.0, -12.5, 2.675, 1.005, 0.125, 1e9]
EDGE_CASE_IDS = [None, -7, 0, 9_000_000_001]
EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(2024, 2, 29),
    date(2024, 7, 1),
    date(2024, 6, 30),
    date(2026, 3, 7),
]
EDGE_CASE_LOAD_TIMES = [
    datetime(2024, 12, 30, 12),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 11, 20, 23, 59, 59),
    datetime(2025, 11, 20, 23, 59, 59, 500000),
    datetime(2025, 12, 1),
    datetime(2026, 1, 5),
]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "  ",
    "2.0",
    "1.7",
    "12,50",
    "1e3",
    "NaN",
    "5%",
    "３",
    "-0",
    "007",
    "1.",
    ".5",
    "+1",
    "3\n",
]
EDGE_CASE_NUMERIC_STRINGS += [
    " 3 ",
    "-1",
    "0.1234567",
    "0.50000000000",
    str(2**31),
    str(2**63),
    str(10**16),
    "9" * 50,
]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "2025-02-30",
    "2025-03",
    "31/12/2025",
    " 2025-03-09 02:30:00 ",
    "2025-12-31T23:59:59",
]
EDGE_CASE_DATE_STRINGS += ["2026-01-01", "2025-1-1", "0000-01-01", "2025-01-01\n"]
EDGE_CASE_DATE_STRINGS += [
    "2025-01-01 24:00:00",
    "2025-01-01 23:59:60",
    "2025-01-01 10:00",
]
EDGE_CASE_CHECK_TIMES = [
    "",
    "soon",
    "2025-02-30T10:00:00+00:00",
    "2025-03-09T02:30:00",
    "2025-03-09 02:30:00+00:00",
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.12):
        return (
            self.random.choice(list(edge_cases))
            if self.random.random() < edge_case_rate
            else default
        )

    def code(self, allowed_values):
        value = self.random.choice(allowed_values)
        return self.mostly(value, [*EDGE_CASE_TEXT, value.upper(), f" {value} "])

    def link(self, max_id: int):
        return self.mostly(
            self.mostly(self.random.randint(1, max_id), [1], 0.35), EDGE_CASE_IDS
        )

    def amount(self, value: float):
        return self.mostly(round(value, 2), EDGE_CASE_NUMBERS, 0.06)

    def day(self):
        return self.mostly(
            date(2025, 11, 25) + timedelta(self.random.randrange(10)), EDGE_CASE_DATES
        )

    def load_time(self) -> datetime:
        return self.mostly(
            datetime(2025, 11, 22) + timedelta(hours=self.random.randrange(15 * 24)),
            EDGE_CASE_LOAD_TIMES,
            0.25,
        )

    def logged(self, records: list[tuple]) -> list[tuple]:
        """Add out-of-order sequence numbers, load times and duplicates; one row's copies fill a third of the table."""
        sequence_numbers = self.random.sample(range(1, 3 * len(records)), len(records))
        rows = [
            (*record, sequence_number, self.load_time())
            for record, sequence_number in zip(records, sequence_numbers)
        ]
        rows += self.random.choices(rows, k=len(rows) // 10)
        rows += [self.random.choice(rows)] * (len(rows) // 2)
        self.random.shuffle(rows)
        return rows

    def key(self, record_id: int):
        return self.mostly(record_id, [None, 1, max(record_id - 1, 1), -record_id])

    def customer(self, customer_id: int) -> tuple:
        segment = self.code(shop.CUSTOMER_SEGMENTS)
        status = self.code(shop.CUSTOMER_STATUSES)
        location = self.code(["SP", "RJ", "NA"]), self.mostly(
            "Town", [*EDGE_CASE_TEXT, "x" * 5000], 0.3
        )
        return (
            self.key(customer_id),
            segment,
            *location,
            self.day(),
            self.mostly(True, [None, False]),
            status,
        )

    def product(self, product_id: int) -> tuple:
        cost = self.random.uniform(2, 200)
        attributes = (
            self.mostly(f"SKU-{product_id:06d}", EDGE_CASE_TEXT),
            self.code(["garden", "Toys"]),
            self.code(["basic", "plus"]),
        )
        prices = self.mostly(
            round(cost * 2, 2), [None, NAN, 0.0, INF], 0.2
        ), self.amount(cost)
        return (
            self.key(product_id),
            *attributes,
            *prices,
            self.mostly(7001, [None]),
            self.code(shop.PRODUCT_STATUSES),
        )

    def order(self, order_id: int) -> tuple:
        quantity = self.random.randint(1, 4)
        price = round(self.random.lognormvariate(3, 0.4), 2)
        discount = self.random.choice([0.0, 0.05, 0.125])
        shipping = self.random.choice([0.0, 7.65])
        total = self.mostly(
            self.amount(quantity * price * (1 - discount) + shipping),
            [INF, 1e17],
            0.004,
        )
        numeric_fields = self.mostly(
            quantity, [None, 0, -2, 2**31 - 1], 0.06
        ), self.amount(price)
        numeric_fields += (
            self.mostly(discount, [None, NAN, 12.0, 150.0, 0.0000005], 0.06),
            self.amount(shipping),
            total,
        )
        delivery_days = self.mostly(3.0, [None, NAN, 2.5, -4.0, 1e7, -1e7, INF], 0.3)
        leading_fields = (
            self.key(order_id),
            self.day(),
            self.link(60),
            self.link(25),
            self.code(shop.CHANNELS),
        )
        return (
            *leading_fields,
            *numeric_fields,
            self.code(shop.ORDER_STATUSES),
            delivery_days,
        )

    def retry_chain(self, length: int) -> list[tuple]:
        """Generate two versions per order ID, sharing one amount with the previous order and one with the next."""
        order_ids = self.random.sample(range(5000, 6000), length)
        return [
            (
                order_id,
                date(2025, 11, 30),
                2,
                2,
                "web",
                1,
                10.0,
                0.0,
                0.0,
                10.0 + index + version,
                "pending",
                None,
            )
            for index, order_id in enumerate(order_ids)
            for version in (0, 1)
        ]

    def payment(self, payment_id: int, order: tuple) -> tuple:
        payment_date = order[1] and order[1] + timedelta(
            self.random.choice([0, 1, 2, 2, 3, -1])
        )
        codes = self.code(shop.PAYMENT_METHODS), self.code(shop.PAYMENT_STATUSES)
        paid_amount = self.mostly(
            order[9] and order[9] + self.random.choice([0, 0, 0.01, 0.02]),
            EDGE_CASE_NUMBERS,
        )
        order_id = self.mostly(order[0], [1, 1, *EDGE_CASE_IDS], 0.3)
        return (
            self.key(payment_id),
            order_id,
            payment_date,
            *codes,
            paid_amount,
            self.mostly(1, [None, 0, 6], 0.3),
        )

    def event(self, event_id: int) -> tuple:
        edge_case_times = [
            None,
            datetime(1969, 12, 31, 23, 50),
            datetime(2025, 3, 9, 1, 59, 58),
        ]
        edge_case_times += [
            datetime(2025, 12, 31, 23, 59, 59),
            datetime(2025, 12, 31, 23, 59, 59, 1),
        ]
        lag = timedelta(seconds=self.random.choice([-0.5, 0, 1500, 1500.5, 1501]))
        foreign_keys = self.link(60), self.mostly(None, [self.link(400)], 0.4)
        codes = self.code(shop.EVENT_TYPES), self.code(shop.DEVICE_TYPES)
        seconds = self.mostly(self.random.randint(5, 900), [None, 0, -1, 3600, 86400])
        return (
            self.key(event_id),
            self.mostly(self.load_time() - lag, edge_case_times),
            *foreign_keys,
            *codes,
            seconds,
        )

    def upload(self, order_id: int) -> tuple:
        def generate_numeric_string(value):
            return self.mostly(str(value), EDGE_CASE_NUMERIC_STRINGS, 0.1)

        leading_fields = (
            generate_numeric_string(order_id),
            self.mostly("2025-05-05", EDGE_CASE_DATE_STRINGS, 0.4),
            generate_numeric_string(1),
            generate_numeric_string(2),
        )
        numeric_fields = map(generate_numeric_string, (2, 19.9, 0.125, 0, 34.83))
        return (
            *leading_fields,
            self.code(shop.CHANNELS),
            *numeric_fields,
            self.code(shop.ORDER_STATUSES),
            generate_numeric_string(3),
        )

    def run(self, run_number: int) -> list[tuple]:
        start_time = self.mostly(
            datetime(2025, 2, 20) + timedelta(hours=36 * self.random.randrange(40)),
            EDGE_CASE_LOAD_TIMES,
            0.3,
        )
        run_id = f"qr_{self.random.getrandbits(32):08x}"
        utc_offset = self.random.choice(["+00:00", "-03:00", "+05:30"])
        rows = []
        for dataset in self.random.sample(
            ["orders", "Orders", "events"], self.random.randint(1, 3)
        ):
            for rule in self.random.sample(range(5), 4):
                timestamp = (
                    start_time + timedelta(seconds=self.random.choice([0, 0.25, 2]))
                ).isoformat() + utc_offset
                status = self.mostly(
                    "FAIL" if self.random.random() < rule / 4 else "PASS",
                    ["fail", "SKIPPED"],
                    0.05,
                )
                severity = self.mostly(
                    ("critical", "error", "warning")[rule % 3], ["info", "critical"]
                )
                observed = self.mostly(
                    f"0.{self.random.randrange(1000)}",
                    ["exception", "1e-3", "-1", "1.", "7"],
                    0.3,
                )
                result_fields = (
                    observed,
                    "1.0",
                    self.random.randrange(50),
                    self.random.choice(EDGE_CASE_TEXT[1:]),
                    1.5,
                )
                executed_at = self.mostly(
                    timestamp, EDGE_CASE_CHECK_TIMES, 1 if run_number == 1 else 0.1
                )
                rows.append(
                    (
                        run_id,
                        dataset,
                        f"rule_{rule}",
                        status,
                        severity,
                        *result_fields,
                        executed_at,
                    )
                )
        return rows * self.mostly(1, [2])


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    generator = _RowGenerator(seed)
    orders = [generator.order(order_id) for order_id in range(1, 401)]
    runs = [row for run_number in range(1, 50) for row in generator.run(run_number)]
    return {
        "bronze_customers": generator.logged(
            [generator.customer(customer_id) for customer_id in range(1, 61)]
        ),
        "bronze_products": generator.logged(
            [generator.product(product_id) for product_id in range(1, 26)]
        ),
        "bronze_orders": generator.logged(orders + generator.retry_chain(20)),
        "bronze_payments": generator.logged(
            [
                generator.payment(payment_id, order)
                for payment_id, order in enumerate(orders, 1)
            ]
        ),
        "bronze_events": generator.logged(
            [generator.event(event_id) for event_id in range(1, 601)]
        ),
        "landing_orders": generator.logged(
            [generator.upload(order_id) for order_id in range(1, 301)]
        ),
        "order_reviews": [
            (
                review_id,
                generator.link(400) or 1,
                generator.load_time(),
                review_id % 3 == 0,
            )
            for review_id in range(120)
        ],
        "quality_runs": runs,
        "audit_runs": [
            (row[0], datetime(2025, 3, 9, 2, 30), *row[1:7], "")
            for row in runs[:40] * 2
        ],
    }


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[tuple]], template_dir: Path
) -> str:
    """Write each table as Parquet using its schema from ``template_dir``, and copy that directory's config tables."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in rows_by_table.items():
        schema = pq.read_schema(template_dir / f"{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record, strict=True)) for record in records], schema
        )
        pq.write_table(
            table,
            output_dir / f"{name}.parquet",
            row_group_size=max(len(records) // 3, 1),
        )
    for name in CONFIG_TABLES:
        shutil.copyfile(
            template_dir / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    return str(output_dir)
