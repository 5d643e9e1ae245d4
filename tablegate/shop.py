"""The shop's data model: five datasets with their primary keys, foreign keys, allowed values and rule suites."""

from collections.abc import Iterable
from dataclasses import replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablegate import rules
from tablegate.rules import CRITICAL, Rule
from tablegate.sources.config import load_rules
from tablegate.sources.tables import read_dataset, read_layer, read_table

PERIOD_START = "2025-01-01"
PERIOD_END = "2025-12-31 23:59:59"

# The business columns of each dataset as they are stored in bronze. The first is the primary key.
COLUMNS = {
    "customers": {
        "customer_id": "bigint",
        "customer_segment": "string",
        "state": "string",
        "city": "string",
        "registration_date": "date",
        "marketing_opt_in": "boolean",
        "customer_status": "string",
    },
    "products": {
        "product_id": "bigint",
        "sku": "string",
        "department": "string",
        "category": "string",
        "unit_price": "double",
        "cost_price": "double",
        "supplier_id": "bigint",
        "product_status": "string",
    },
    "orders": {
        "order_id": "bigint",
        "order_date": "date",
        "customer_id": "bigint",
        "product_id": "bigint",
        "channel": "string",
        "quantity": "int",
        "unit_price_at_order": "double",
        "discount_rate": "double",
        "shipping_amount": "double",
        "order_amount": "double",
        "order_status": "string",
        "delivery_days": "double",
    },
    "payments": {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_date": "date",
        "payment_method": "string",
        "payment_status": "string",
        "amount_paid": "double",
        "installments": "int",
    },
    "events": {
        "event_id": "bigint",
        "event_timestamp": "timestamp_ntz",
        "customer_id": "bigint",
        "order_id": "bigint",
        "event_type": "string",
        "device_type": "string",
        "session_duration_seconds": "int",
    },
}
DATASETS = tuple(COLUMNS)
FACTS = ("orders", "payments", "events")
KEYS = {dataset: next(iter(columns)) for dataset, columns in COLUMNS.items()}

# The business date column of each fact table, used to partition it in silver and gold.
BUSINESS_DATES = {
    "orders": "order_date",
    "payments": "payment_date",
    "events": "event_timestamp",
}

# The columns that identify a fact row independently of its surrogate key.
NATURAL_KEYS = {
    "orders": ("customer_id", "product_id", "order_date", "order_amount"),
    "payments": ("order_id", "payment_status"),
    "events": ("customer_id", "event_timestamp", "event_type"),
}

# The allowed values of each categorical column.
CUSTOMER_SEGMENTS = ("mass", "premium", "corporate")
CUSTOMER_STATUSES = ("active", "inactive")
PRODUCT_STATUSES = ("active", "discontinued")
SALES_CHANNELS = ("app", "web", "store", "marketplace")
CHANNELS = (*SALES_CHANNELS, "unknown")
ORDER_STATUSES = ("completed", "cancelled", "returned", "pending")
PAYMENT_METHODS = ("pix", "credit_card", "boleto", "wallet")
PAYMENT_STATUSES = ("approved", "refunded", "failed", "pending")
EVENT_TYPES = (
    "page_view",
    "search",
    "add_to_cart",
    "checkout_started",
    "purchase",
    "support_contact",
)
DEVICE_TYPES = ("mobile", "desktop", "tablet")

# Payment statuses that mean the customer was charged, and event types associated with an order.
CHARGED_STATUSES = ("approved", "refunded")
ORDER_EVENT_TYPES = ("purchase", "checkout_started")

PAYMENT_TERM_DAYS = 2
# The 15-minute load interval for events, plus a 10-minute SLA.
EVENT_DELAY_SECONDS = 25 * 60


class ForeignKey(NamedTuple):
    """A column that references the primary key of the same name in a parent dataset."""

    child: str
    column: str
    parent: str
    optional: bool = False

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("orders", "product_id", "products"),
    ForeignKey("payments", "order_id", "orders"),
    ForeignKey("events", "customer_id", "customers"),
    ForeignKey("events", "order_id", "orders", optional=True),
)

# The standard suite of each dataset, with its completeness thresholds and expected row counts.
STANDARD_RULES = {
    "customers": (
        rules.schema("customers", COLUMNS["customers"]),
        rules.not_null("customers", "customer_id"),
        rules.unique("customers", "customer_id"),
        rules.domain("customers", "customer_status", CUSTOMER_STATUSES),
        rules.domain("customers", "customer_segment", CUSTOMER_SEGMENTS),
        rules.completeness("customers", "state", 0.99),
        rules.row_count("customers", 4500, 5500),
    ),
    "products": (
        rules.schema("products", COLUMNS["products"]),
        rules.not_null("products", "product_id"),
        rules.unique("products", "product_id"),
        rules.unique("products", "sku"),
        rules.positive("products", "unit_price"),
        rules.positive("products", "cost_price"),
        rules.domain("products", "product_status", PRODUCT_STATUSES),
        rules.row_count("products", 250, 350),
    ),
    "orders": (
        rules.not_null("orders", "order_id"),
        rules.unique("orders", "order_id"),
        rules.not_null("orders", "customer_id"),
        rules.foreign_key("orders", "customer_id", "customers"),
        rules.foreign_key("orders", "product_id", "products"),
        rules.domain("orders", "order_status", ORDER_STATUSES),
        rules.domain("orders", "channel", CHANNELS),
        rules.positive("orders", "quantity"),
        rules.completeness("orders", "channel", 0.998),
        rules.row_count("orders", 28000, 32000),
    ),
    "payments": (
        rules.not_null("payments", "payment_id"),
        rules.unique("payments", "payment_id"),
        rules.foreign_key("payments", "order_id", "orders"),
        rules.domain("payments", "payment_method", PAYMENT_METHODS),
        rules.domain("payments", "payment_status", PAYMENT_STATUSES),
        rules.positive("payments", "amount_paid").where("payment_status", "approved"),
        rules.row_count("payments", 28000, 32000),
    ),
    "events": (
        rules.not_null("events", "event_id"),
        rules.unique("events", "event_id"),
        rules.foreign_key("events", "customer_id", "customers"),
        rules.domain("events", "event_type", EVENT_TYPES),
        rules.domain("events", "device_type", DEVICE_TYPES),
        rules.not_future("events", "event_timestamp", PERIOD_END),
        rules.positive("events", "session_duration_seconds"),
        rules.row_count("events", 55000, 65000),
        rules.foreign_key("events", "order_id", "orders", optional=True),
    ),
}

# The audit suite, with the minimum pass rate for each rule.
AUDIT_RULES = (
    rules.column_set("customers", COLUMNS["customers"]),
    rules.not_null("customers", "customer_id").named("pk_not_null"),
    rules.unique("customers", "customer_id").named("pk_unique"),
    rules.completeness("customers", "state", 0.99),
    rules.positive("products", "unit_price", CRITICAL).where_present().at_least(1.0),
    rules.unique("products", "sku"),
    rules.unique("orders", "order_id").named("pk_unique"),
    rules.foreign_key("orders", "customer_id", "customers")
    .at_least(1.0)
    .named("customer_referential_integrity"),
    rules.domain("orders", "order_status", ORDER_STATUSES, CRITICAL)
    .at_least(0.999)
    .named("status_domain"),
    rules.positive("orders", "quantity", CRITICAL).at_least(0.999),
    rules.completeness("orders", "channel", 0.998),
    rules.foreign_key("payments", "order_id", "orders")
    .at_least(1.0)
    .named("order_referential_integrity"),
    rules.domain("payments", "payment_method", PAYMENT_METHODS, CRITICAL).at_least(
        0.999
    ),
    rules.unique("events", "event_id"),
    rules.not_future("events", "event_timestamp", PERIOD_END)
    .at_least(1.0)
    .named("timestamp_freshness"),
    rules.foreign_key("events", "customer_id", "customers")
    .at_least(1.0)
    .named("customer_referential_integrity"),
)
BUILT_IN_SUITES = {
    "standard": tuple(chain(*STANDARD_RULES.values())),
    "audit": AUDIT_RULES,
}

_INGEST_METADATA_SCHEMA = "ingest_seq bigint, ingested_at timestamp_ntz"


def business_schema(dataset: str) -> str:
    """Return the DDL schema of a dataset's business columns."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[dataset].items()
    )


def bronze_schema(dataset: str) -> str:
    """Return the DDL schema of a dataset's bronze table."""
    return f"{business_schema(dataset)}, {_INGEST_METADATA_SCHEMA}"


def upload_schema(dataset: str) -> str:
    """Return the DDL schema of a dataset's landing table, where every business column is a string."""
    return ", ".join(
        [*(f"{name} string" for name in COLUMNS[dataset]), _INGEST_METADATA_SCHEMA]
    )


def bronze(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a dataset's bronze table."""
    return read_dataset(spark, data_dir, "bronze", dataset)


def read_bronze_layer(
    spark: SparkSession, data_dir: str, *datasets: str
) -> dict[str, DataFrame]:
    """Read the given bronze tables, or all five by default."""
    return read_layer(spark, data_dir, "bronze", datasets or DATASETS)


def read_bronze_for_refs(
    spark: SparkSession, data_dir: str, column_refs: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the bronze tables for the given ``dataset.column`` references."""
    return read_bronze_layer(
        spark, data_dir, *sorted({ref.split(".")[0] for ref in column_refs})
    )


def read_uploads(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a dataset's uploads from its landing table, with business columns as strings."""
    return read_table(spark, data_dir, f"landing_{dataset}", upload_schema(dataset))


def suite(
    spark: SparkSession, data_dir: str, name: str, built_in: bool = False
) -> list[Rule]:
    """Load a suite from the rule table in ``data_dir``, which must exist, or the built-in suite if ``built_in``."""
    if built_in:
        return [
            replace(rule, rule_id=rule_id)
            for rule_id, rule in enumerate(BUILT_IN_SUITES[name], 1)
        ]
    return load_rules(spark, data_dir, name, PERIOD_END)
