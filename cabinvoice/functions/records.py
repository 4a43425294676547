"""Serialize rows for downstream consumers."""

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json


def to_json_record(*columns: str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
