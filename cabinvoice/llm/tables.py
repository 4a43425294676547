"""Read the corpus tables, each stored as NAME.parquet in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from cabinvoice.sources.dataset import repartition_if_small

# Each table's columns, with the id column first.
TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_COLUMNS[name][0]
    )
