"""Profile, validate and deduplicate the stored feedback table."""

import operator
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from cabinvoice.functions.labels import is_label
from cabinvoice.functions.numbers import total
from cabinvoice.operators.sizing import estimate_num_tasks
from cabinvoice.session import checkpoint, overridden
from cabinvoice.sources.tables import ParquetTable, Table

# Declared maximum length, in characters, of each short string column in the feedback table.
DECLARED_LENGTHS = {
    "channel": 50,
    "country": 3,
    "negativereason": 100,
    "airline": 50,
    "sentiment_gold": 50,
    "negativereason_gold": 100,
}

# Values take about ten times their shuffle size in a task's aggregation hash table.
_PROFILE_BYTES_PER_TASK = 8 << 20


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's row, null, exact distinct and empty-string counts, and max length.

    Columns of the same type are unpivoted and counted by value together, so each is scanned once.
    A task keeps its distinct values in memory, so the task count scales with the input size.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)

    def count_values(dtype: str, columns: list[str]) -> DataFrame:
        length = F.length("value") if dtype == "string" else lit(None)
        return (
            df.unpivot([], columns, "column_name", "value")
            .groupBy("column_name", "value")
            .agg(count("*").alias("count"), isnull("value").alias("is_null"))
            .select(
                "column_name", "count", "is_null", length.cast("long").alias("length")
            )
        )

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    counts_df = reduce(
        DataFrame.union, [count_values(*group) for group in columns_by_type.items()]
    )
    column_names_df = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    is_string = col("column_name").isin(columns_by_type["string"])
    profile_df = (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            count_rows_where(col("is_null")).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            when(is_string, count_rows_where(col("length") == 0)).alias("empty_count"),
            F.max("length").alias("max_length"),
        )
    )
    # Avoid `repartition`: it would shuffle before partial aggregation and skew on frequent values.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": estimate_num_tasks(df),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _PROFILE_BYTES_PER_TASK,
    }
    with overridden(df.sparkSession, shuffle_conf):
        return checkpoint(profile_df)


def build_failure_conditions() -> dict[str, Column]:
    """Map each validated column to a condition that is true when it violates its constraint."""
    conditions = {
        name: F.length(name) > max_length
        for name, max_length in DECLARED_LENGTHS.items()
    }
    conditions["airline_sentiment"] = ~is_label("airline_sentiment")
    conditions["trust"] = ~col("trust").between(0, 1)
    return conditions


def validate_feedback(
    feedback: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Split rows into valid and quarantine tables, adding `failed_columns` to quarantined rows.

    Null values pass every check.
    """
    conditions = build_failure_conditions()
    is_invalid = reduce(operator.or_, conditions.values()).eqNullSafe(True)
    failed_columns = array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )
    quarantine_table.replace(
        feedback.filter(is_invalid).withColumn("failed_columns", failed_columns)
    )
    valid_table.replace(feedback.filter(~is_invalid))


def count_copies(feedback: DataFrame) -> DataFrame:
    """Deduplicate judgements, recording each one's number of occurrences in `copies`.

    Duplicates match on every column, so partial aggregation collapses them before the shuffle.
    """
    columns = [name for name in feedback.columns if name != "copies"]
    return feedback.groupBy(*columns).agg(count("*").alias("copies"))


def deduplicate_feedback(table: ParquetTable) -> None:
    """Remove duplicates left by repeated loads. An interrupted run loses no judgements."""
    table.rewrite(count_copies)
