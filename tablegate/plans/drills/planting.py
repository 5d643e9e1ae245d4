"""Inject logged defects into copies of the tables and compare a check suite's findings with the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import rules, shop
from tablegate.functions.ratios import total
from tablegate.operators import defects
from tablegate.operators.defects import Defect
from tablegate.operators.flags import violates_any, flag_name, flag_rows
from tablegate.runtime.frames import Tables, create_small_df, union_all
from tablegate.runtime.session import parallel_map
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.tables import store, store_with_csv

# The checks that a clean order passes, each named after the defect it must detect.
DRILL_RULES = (
    rules.not_null("orders", "channel").named("completeness_channel"),
    rules.domain("orders", "order_status", shop.ORDER_STATUSES).named(
        "domain_order_status"
    ),
    rules.positive("orders", "quantity").named("positive_quantity"),
    rules.foreign_key("orders", "customer_id", "customers").named(
        "referential_customer_id"
    ),
    rules.unique("orders", "order_id").named("uniqueness_order_id"),
)


def standard_defects(dataset: str, tables: Tables) -> Sequence[Defect]:
    """Return the defects to inject into a dataset, each with its frequency and invalid value."""
    match dataset:
        case "customers":
            return [defects.wrong_value("completeness_state", 50, "state", None)]
        case "products":
            return [
                defects.wrong_value("completeness_unit_price", 12, "unit_price", None)
            ]
        case "orders":
            return [
                defects.wrong_value("completeness_channel", 90, "channel", None),
                defects.wrong_value(
                    "domain_order_status", 35, "order_status", "in_review"
                ),
                defects.wrong_value("positive_quantity", 25, "quantity", 0),
                defects.orphan_key(
                    "referential_customer_id",
                    15,
                    "customer_id",
                    tables["customers"],
                    "customer_id",
                ),
                defects.duplicate_row("uniqueness_order_id", 2),
                defects.outlier(
                    "outlier_order_amount",
                    30,
                    {"quantity": range(25, 80)},
                    {"order_amount": (2.5, 6)},
                ),
            ]
        case "payments":
            return [
                defects.wrong_value(
                    "domain_payment_method", 20, "payment_method", "crypto"
                ),
                defects.orphan_key(
                    "referential_order_id", 15, "order_id", tables["orders"], "order_id"
                ),
            ]
        case "events":
            return [
                defects.wrong_value(
                    "freshness_event_timestamp",
                    1,
                    "event_timestamp",
                    "2026-04-01 00:00:00",
                )
            ]
    raise KeyError(dataset)


def corrupt_layer(
    spark: SparkSession, tables: Tables, target_dir: str, seed: int
) -> tuple[Tables, DataFrame]:
    """Write a bronze layer with the standard defects and its ``defect_log`` to ``target_dir``, and return both."""

    def corrupt_table(dataset: str) -> tuple[DataFrame, DataFrame]:
        defect_specs = standard_defects(dataset, tables)
        log_df = defects.sample_targets(
            tables[dataset], "ingest_seq", defect_specs, seed
        )
        corrupted_df = store(
            defects.apply_defects(
                tables[dataset], "ingest_seq", defect_specs, log_df, seed
            ),
            f"{target_dir}/bronze_{dataset}",
        )
        return corrupted_df, log_df.select(
            "rule", "defect_no", F.lit(dataset).alias("dataset"), "ingest_seq", "detail"
        )

    corrupted_dfs, log_dfs = zip(*parallel_map(spark, tables, corrupt_table).values())
    return dict(zip(tables, corrupted_dfs)), store_with_csv(
        union_all(log_dfs), target_dir, "defect_log"
    )


def inject_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Copy the bronze tables to ``corrupted/`` with an exact number of seeded defects, and return the defect log."""
    target_dir = f"{resolve_output_dir(spark, output_dir)}/corrupted"
    _, log_df = corrupt_layer(
        spark, shop.read_bronze_layer(spark, data_dir), target_dir, seed
    )
    return log_df.drop("detail")


def defect_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Test the order checks by counting injected defects, detected defects and false positives per defect type.

    Defects are injected into clean orders, at most one per order. The checks run on the corrupted table without
    access to the defect log.
    """
    target_dir = f"{resolve_output_dir(spark, output_dir)}/drill"
    tables = shop.read_bronze_layer(spark, data_dir, "orders", "customers")
    parents = {"customers": tables["customers"].where("customer_id IS NOT NULL")}
    flagged_df = flag_rows(
        tables["orders"].where("order_id IS NOT NULL"), DRILL_RULES, parents
    )
    clean_df = materialize(
        flagged_df.where(~violates_any(DRILL_RULES)).select(
            *(rule.columns[0] for rule in DRILL_RULES)
        )
    )

    rule_names = [rule.name for rule in DRILL_RULES]
    defect_specs = [
        defect
        for defect in standard_defects("orders", tables)
        if defect.rule in rule_names
    ]
    log_df = store(
        defects.sample_disjoint_targets(clean_df, "order_id", defect_specs, seed),
        f"{target_dir}/defect_log",
    )
    corrupted_df = store(
        defects.apply_defects(clean_df, "order_id", defect_specs, log_df, seed),
        f"{target_dir}/corrupted_orders",
    )

    violated_rules = F.array(
        *(F.when(F.col(flag_name(rule)), rule.name) for rule in DRILL_RULES)
    )
    violations_df = flag_rows(corrupted_df, DRILL_RULES, parents).select(
        "order_id", F.explode(violated_rules).alias("rule")
    )
    detected_df = violations_df.dropna().groupBy("rule", "order_id").count()
    comparison_df = create_small_df(spark, zip(rule_names), "rule string").join(
        detected_df.join(log_df, ["rule", "order_id"], "full"), "rule", "left"
    )
    is_injected = F.isnotnull("defect_no")
    is_detected = F.isnotnull("count")
    counts_df = comparison_df.groupBy("rule").agg(
        F.count_if(is_injected).alias("planted"),
        total("count").alias("failed_rows"),
        F.count_if(is_detected & is_injected).alias("caught"),
        F.count_if(is_detected & ~is_injected).alias("false_alarms"),
    )
    total_rows = corrupted_df.agg(F.count("*")).scalar().alias("total_rows")
    return counts_df.select(
        "rule", total_rows, "planted", "failed_rows", "caught", "false_alarms"
    )
