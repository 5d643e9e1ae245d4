"""Helpers for processing many columns at once. Each is identified by a *column ref*, ``dataset.column``.

Unpivoting into rows of ``column_ref`` and ``value`` lets the columns share one table scan and one shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    TimestampNTZType,
)

from tablegate.functions.values import nan_to_null
from tablegate.layout import get_business_columns
from tablegate.runtime.frames import (
    Tables,
    get_tables_session,
    create_small_df,
    union_all,
)


def columns_by_dataset(column_refs: Iterable[str]) -> dict[str, list[str]]:
    dataset_columns = defaultdict(list)
    for ref in column_refs:
        dataset, name = ref.split(".", 1)
        dataset_columns[dataset].append(name)
    return dataset_columns


def stack_columns(
    tables: Tables, column_refs: Iterable[str], *id_columns: Column
) -> DataFrame:
    """Unpivot columns of compatible types into ``column_ref`` and ``value``, converting NaN to null.

    ``id_columns`` are named expressions included in every output row.
    """
    unpivoted_dfs = []
    for dataset, column_names in columns_by_dataset(column_refs).items():
        df = tables[dataset]
        value_columns = [
            nan_to_null(df, name).alias(f"{dataset}.{name}") for name in column_names
        ]
        unpivoted_dfs.append(
            df.unpivot(list(id_columns), value_columns, "column_ref", "value")
        )
    return union_all(unpivoted_dfs)


def fill_missing_refs(
    metrics_df: DataFrame, column_refs: Sequence[str], fill_columns: Sequence[str]
) -> DataFrame:
    """Return metrics for all ``column_refs``, adding rows for missing refs. Nulls in ``fill_columns`` become 0."""
    refs_df = create_small_df(
        metrics_df.sparkSession, zip(column_refs), "column_ref string"
    )
    return refs_df.join(metrics_df, "column_ref", "left").fillna(0, list(fill_columns))


def list_columns(tables: Tables) -> DataFrame:
    """List each table's business columns with their ordinal ``position`` and ``stored_type``."""
    columns = [
        (
            f"{dataset}.{name}",
            dataset,
            name,
            position,
            df.schema[name].dataType.simpleString(),
        )
        for dataset, df in tables.items()
        for position, name in enumerate(get_business_columns(df))
    ]
    schema = "column_ref string, dataset string, column_name string, position int, stored_type string"
    return create_small_df(get_tables_session(tables), columns, schema)


def value_counts(tables: Tables) -> list[DataFrame]:
    """Count ``rows`` per ``value``, including null, in every business column. Return one DataFrame per type family.

    Values stay within their type family, which avoids precision loss and string formatting. Each column is read once.
    """
    refs_by_type = defaultdict(list)
    for dataset, df in tables.items():
        for name in get_business_columns(df):
            refs_by_type[_type_family(df.schema[name].dataType)].append(
                f"{dataset}.{name}"
            )
    return [
        stack_columns(tables, column_refs)
        .groupBy("column_ref", "value")
        .agg(F.count("*").alias("rows"))
        for column_refs in refs_by_type.values()
    ]


def _type_family(data_type: DataType) -> DataType:
    """Return the type that Spark losslessly widens ``data_type`` to when combining it with compatible types."""
    match data_type:
        case IntegralType():
            return LongType()
        case FloatType():
            return DoubleType()
        case DateType():
            return TimestampNTZType()
    return data_type
