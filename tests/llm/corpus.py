"""Helpers for generating synthetic words and documents in tests."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_shard anchor chat component component_id count cut digest hash held_out ids n_links n_words "
    "offset rank row runs score size template turns version words"
).split()


def generate_words(
    seed: int, count: int, syllables: str = "ka lo mi nu pe ra so ti vu we"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def mutate_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    edit_indices = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{i}" if i in edit_indices else word for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions, plus `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", records).coalesce(3)
    )


def min_reachable_nodes(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
