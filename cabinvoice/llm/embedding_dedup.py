"""Near-duplicate embedding clustering using an inverted multi-index.

Each vector is assigned to its nearest index cell (as a "resident") and probes the nearby cells (as
a "visitor"), where it is compared with the assigned vectors that have the same label. Identical
vectors are deduplicated first. Skewed cells are split into tiles, and each tile returns link counts
and local connected components instead of individual pairs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from cabinvoice.llm.multi_index import MultiIndex, normalize_vectors
from cabinvoice.llm.ragged import from_lists, concat_ranges, to_lists
from cabinvoice.llm.tasks import BatchData, map_groups, store
from cabinvoice.operators.components import connected_components
from cabinvoice.operators.joins import LookupTable

_VECTORS_PER_CELL = 32
_SAMPLE_PER_CENTROID = 8
_VECTOR_BATCH_SIZE = 1024


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.995,
    sample_rows: int = 16_384,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of (vec_id, embedding, label).

    Two rows are linked if they have the same label and their double-precision cosine similarity is
    at least `min_cosine`. There are no false positives, and recall for pairs exactly at the
    threshold is about `recall`. component_id is the smallest vec_id in the connected component,
    and the row with that ID is kept. The codebooks are fitted on at most `sample_rows` vectors,
    but all vectors are indexed.

    A row has no links if its ID, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite element. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other, and rows with the same vec_id share a component. Other columns
    are ignored, and empty input gives empty output. `tile_rows` limits the work per task and does
    not affect the result.
    """
    if not (
        0 < min_cosine <= 1 and 0 < recall <= 1 and min(sample_rows, tile_rows) > 0
    ):
        raise ValueError(
            "Need a cosine and a recall above 0 and up to 1, and positive sizes"
        )
    digest = unhex(sha2(to_json(struct("label", "embedding")), 256))
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumn("digest", when(_is_valid_embedding(), digest))
    unique_vectors = store(
        rows.filter(_is_valid_embedding())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("label").alias("label"),
            first("embedding").alias("embedding"),
        )
    )
    index = _fit_index(unique_vectors, min_cosine, recall, sample_rows)
    tile_matches = store(
        map_groups(
            _assign_tiles(unique_vectors, index, tile_rows),
            ["label", "dimensions", "cell", "resident_tile", "visitor_tile"],
            partial(_compare_tile_vectors, min_cosine),
            "digest binary, first_id long, n_links long, least long",
        )
    )

    link_counts = tile_matches.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    linked = unique_vectors.select("digest", "first_id", "copies").join(
        link_counts, "digest", "left"
    )
    linked = LookupTable(linked.filter("copies > 1 OR n_links > 0"), "digest", "copies")
    rows = store(linked.attach(rows.select("vec_id", "digest")).drop("digest"))
    edges = rows.select("vec_id", "first_id").union(
        tile_matches.select("first_id", "least")
    )
    components = connected_components(edges, "vec_id", "first_id").toDF(
        "vec_id", "component"
    )
    component_id = coalesce("component", "vec_id")
    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    return (
        LookupTable(components, "vec_id")
        .attach(rows)
        .select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _fit_index(
    unique_vectors: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> MultiIndex:
    """Fit a multi-index on a sample, with enough cells for the label group of an average vector."""
    label_counts = unique_vectors.groupBy("label").count()
    n_vectors, sum_squares = label_counts.agg(
        F.sum("count"), F.sum(F.pow("count", 2))
    ).first()
    if not n_vectors:
        return MultiIndex.fit(np.eye(2), 1, min_cosine, recall)
    sample_key = xxhash64("digest")
    oversampled = unique_vectors.filter(
        pmod(sample_key, lit(n_vectors)) < 2 * sample_rows + 32
    )
    sample = (
        oversampled.orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    median_dim = int(np.median(sample.value_lengths()))
    target_centroids = math.ceil(math.sqrt(sum_squares / n_vectors / _VECTORS_PER_CELL))
    n_centroids = min(target_centroids, len(sample) // _SAMPLE_PER_CENTROID + 1)
    vectors = _to_unit_matrix(sample, median_dim + median_dim % 2)
    return MultiIndex.fit(vectors, n_centroids, min_cosine, recall)


def _to_unit_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a matrix of unit vectors, truncated or zero-padded to `dimensions`.

    Resizing only affects cell assignment, not the similarity comparison.
    """
    values, offsets = from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return normalize_vectors(matrix)


def _assign_tiles(
    unique_vectors: DataFrame, index: MultiIndex, tile_rows: int
) -> DataFrame:
    """Return one row per vector and tile, flagged as indexed (`resides`), query (`visits`) or both."""

    @arrow_udf("array<long>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        batches = (
            _to_unit_matrix(vectors[i : i + _VECTOR_BATCH_SIZE], index.dimensions)
            for i in starts
        )
        return pa.concat_arrays(
            [to_lists(*index.nearest_cells(batch)) for batch in batches]
        )

    indexed = store(unique_vectors.withColumn("cells", nearest_cells("embedding")))
    dimensions = size("embedding").alias("dimensions")
    probes = indexed.select("*", dimensions, posexplode("cells").alias("step", "cell"))
    probes = probes.withColumn("place", xxhash64("label", "dimensions", "cell"))
    is_nearest = col("step") == 0
    cell_counts = probes.groupBy("place").agg(
        count_if(is_nearest).alias("residents"), count("*").alias("visitors")
    )
    skewed_cells = LookupTable(
        cell_counts.filter(col("visitors") > tile_rows), "place", "visitors"
    )

    def build_salts(count_col: str) -> tuple[Column, Column]:
        n_salts = greatest(ceil(col(count_col) / tile_rows), lit(1))
        return pmod(xxhash64("digest"), n_salts), sequence(lit(0), n_salts - 1)

    (index_salt, index_salts), (query_salt, query_salts) = build_salts(
        "residents"
    ), build_salts("visitors")
    query_tiles = transform(index_salts, lambda salt: array(salt, query_salt))
    index_tiles = transform(query_salts, lambda salt: array(index_salt, salt))
    tile = explode(
        when(is_nearest, array_union(query_tiles, index_tiles)).otherwise(query_tiles)
    )
    index_tile_id = col("tile")[0]
    query_tile_id = col("tile")[1]
    return (
        skewed_cells.attach(probes)
        .withColumn("tile", tile)
        .select(
            *(
                "label",
                "dimensions",
                "cell",
                "digest",
                "first_id",
                "copies",
                "embedding",
            ),
            index_tile_id.alias("resident_tile"),
            query_tile_id.alias("visitor_tile"),
            (is_nearest & (index_tile_id == index_salt)).alias("resides"),
            (query_tile_id == query_salt).alias("visits"),
        )
    )


def _compare_tile_vectors(min_cosine: float, tile: pa.RecordBatch) -> BatchData:
    """Return each linked vector's neighbour count and its component's smallest ID within a tile.

    To avoid double counting, a pair only counts when the query vector has the smaller digest.
    """
    tile = tile.sort_by("digest")
    vectors = _to_unit_matrix(tile["embedding"], tile["dimensions"][0].as_py())
    query_rows, index_rows = (
        np.flatnonzero(tile[flag_col]) for flag_col in ("visits", "resides")
    )
    is_similar = vectors[query_rows] @ vectors[index_rows].T >= min_cosine
    query_hits, index_hits = np.nonzero(is_similar & (query_rows[:, None] < index_rows))
    src = np.concatenate([query_rows[query_hits], index_rows[index_hits]])
    dst = np.concatenate([index_rows[index_hits], query_rows[query_hits]])

    n_links = np.bincount(src, tile["copies"].to_numpy()[dst]).astype(np.int64)
    min_ids = tile["first_id"].to_numpy().copy()
    while (min_ids[src] != min_ids[dst]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
    linked_rows = np.flatnonzero(n_links)
    keys = {name: tile[name].take(linked_rows) for name in ("digest", "first_id")}
    return keys | {"n_links": n_links[linked_rows], "least": min_ids[linked_rows]}
