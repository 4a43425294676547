"""Deduplication of incoming rows against a large existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, min_by, struct


def deduplicate_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one incoming row for each key that is not in `existing_df`.

    Keeps the first row by `order_by`. Without an ordering, rows sharing a key must be identical.

    Duplicates are combined map-side, before the shuffle. Only the incoming key range is read from
    the existing table, so the scan skips older files when keys increase over time.
    """
    min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
    existing_keys_df = (
        existing_df.select(key).filter(col(key).between(min_key, max_key)).distinct()
    )
    value_columns = [name for name in incoming_df.columns if name != key]
    if order_by:
        first_row = min_by(struct(*value_columns), struct(*order_by))
        agg_exprs = [first_row[name].alias(name) for name in value_columns]
    else:
        agg_exprs = [any_value(name).alias(name) for name in value_columns]
    return incoming_df.groupBy(key).agg(*agg_exprs).join(existing_keys_df, key, "anti")
