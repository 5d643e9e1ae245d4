"""What differs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.values import column, row_hash
from tablegate.operators.joins import lookup
from tablegate.runtime.workspace import materialize


def table_differences(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """``row_count`` per ``change``: rows ``removed`` or ``added``, and rows ``changed`` in each ``column_name``.

    Within a version, rows that share the key must be copies. Only keys and row hashes are shuffled in full;
    the columns are compared for the keys whose hashes differ.
    """
    content = F.struct(*map(column, columns))
    old = before.select(key, row_hash(columns).alias("hash"), content.alias("old"))
    new = after.select(key, row_hash(columns).alias("hash"), content.alias("new"))
    both = old.unionByName(new, allowMissingColumns=True)
    balance = old.select(key, "hash", F.lit(-1).alias("side")).union(
        new.select(key, "hash", F.lit(1))
    )
    unbalanced = (
        balance.groupBy(key, "hash")
        .agg(F.sum("side").alias("surplus"))
        .where("surplus <> 0")
    )
    differing = lookup(
        both,
        materialize(unbalanced.select(key).distinct()),
        [key],
        how="left_semi",
        null_matches=True,
    )
    pairs = differing.groupBy(key).agg(
        *(F.count(side).alias(f"{side}_rows") for side in ("old", "new")),
        *(F.any_value(side, True).alias(side) for side in ("old", "new")),
    )

    changes = [
        ("removed", None, F.expr("old_rows - new_rows")),
        ("added", None, F.expr("new_rows - old_rows")),
    ]
    for name in columns:
        differs = ~F.col("old")[name].eqNullSafe(F.col("new")[name])
        changes.append(
            ("changed", name, F.when(differs, F.least("old_rows", "new_rows")))
        )
    entries = [
        F.struct(F.lit(change), F.lit(name).cast("string"), rows)
        for change, name, rows in changes
    ]
    found = pairs.select(
        F.inline(F.array(*entries)).alias("change", "column_name", "rows")
    ).where("rows > 0")
    return found.groupBy("change", "column_name").agg(F.sum("rows").alias("row_count"))
