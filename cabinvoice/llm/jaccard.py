"""Near-duplicate document clustering with an exact Jaccard self-join on word shingles.

Candidate pairs are found with count-vector R-trees (`count_tree`) and then verified. A single tree
cannot hold a corpus, so the sets are first partitioned into blocks without losing any similar pair:

1. Documents with too many unique shingles cannot match anything and are pruned.
2. Identical shingle sets are deduplicated.
3. Similar sets share one of their rarest shingles (prefix filtering; Chaudhuri et al., ICDE 2006).
   All sets with such a shingle are assigned to one block, keyed by their lowest set id (the leader).
4. Large blocks are split into tiles. Across tiles, only sets outside the block's largest connected
   component are used as probes, so a huge cluster of near-duplicates takes linear time.
"""

import hashlib
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabinvoice.llm.count_tree import CountTree
from cabinvoice.llm.ragged import from_lists, offsets_to_row_indices, to_lists
from cabinvoice.llm.shingles import count_unique_shingles, build_shingle_sets
from cabinvoice.llm.tasks import (
    BatchData,
    map_blocks,
    map_groups,
    store,
    checkpoint_with_total,
)
from cabinvoice.operators.components import connected_components
from cabinvoice.operators.joins import LookupTable, broadcast_if_small, salted_join

# Work is quadratic in the number of sets when all of a tile's sets are close to the threshold.
_SETS_PER_TILE = 256


class _SelfJoinResult(NamedTuple):
    """Self-join outputs for the input rows and the distinct candidate shingle sets."""

    sizes: DataFrame  # (doc_id, n_shingles) for every row
    sets: DataFrame  # (set_id, digest, doc_id, copies, shingles)
    copies: (
        DataFrame  # (doc_id, digest, component) for rows with a duplicated shingle set
    )
    members: DataFrame  # (leader, tiles, tile, set_id) for every block a set belongs to
    components: LookupTable  # (doc_id, component) for linked documents


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every (doc_id, text) row.

    Two documents are linked if their Jaccard similarity is at least `percent` percent; shingles
    are compared by 64-bit hash. component_id is the minimum doc_id in the connected component.
    Null or wordless texts have no shingles and are never linked. Rows with the same doc_id belong
    to one component; rows with a null doc_id are never linked and have a null component_id.
    Texts are not truncated, other columns are ignored, and empty input gives empty output.
    `tile_shingles` limits the work per task and does not affect the result.
    """
    return _attach_component_ids(
        _self_join(documents, shingle_words, percent, tile_shingles)
    )


def jaccard_links(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return `jaccard_components` plus n_links, the number of other rows directly linked to a row.

    Rows with no words or a null doc_id have no links. Duplicate rows link to each other, and rows
    sharing a doc_id all get their maximum count. Pairs are never materialized and exact duplicates
    are compared once, but compute is quadratic in the number of distinct sets in a cluster.
    """
    join_result = _self_join(documents, shingle_words, percent, tile_shingles)
    duplicate_links = join_result.sets.select(
        "digest", (col("copies") - 1).alias("n_links")
    )
    links_by_set = duplicate_links.union(
        _count_links_between_sets(join_result, percent)
    ).groupBy("digest")
    link_counts = LookupTable(
        links_by_set.agg(F.sum("n_links").alias("n_links")), "digest"
    )
    doc_digests = join_result.sets.select("doc_id", "digest").union(
        join_result.copies.select("doc_id", "digest")
    )
    links_per_doc = (
        link_counts.attach(doc_digests)
        .groupBy("doc_id")
        .agg(F.max("n_links").alias("n_links"))
    )
    return (
        LookupTable(links_per_doc, "doc_id")
        .attach(_attach_component_ids(join_result))
        .fillna(0, "n_links")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Keep the row with the lowest doc_id in each `jaccard_components` component, with all columns.

    If several rows share that doc_id, the one with the lexicographically greatest text is kept.
    Rows with a null doc_id are always kept.
    """
    join_result = _self_join(documents, shingle_words, percent, tile_shingles)
    dropped_ids = join_result.components.table.filter("component < doc_id").select(
        "doc_id", lit(True)
    )
    repeated_ids = join_result.sizes.groupBy("doc_id").count().filter("count > 1")
    repeated_ids = repeated_ids.select("doc_id", lit(False))
    drop_flags = (
        dropped_ids.union(repeated_ids).toDF("doc_id", "goes").groupBy("doc_id")
    )
    flagged = LookupTable(drop_flags.agg(F.max("goes").alias("goes")), "doc_id").attach(
        documents.select("doc_id", struct("*").alias("row"))
    )
    deduplicated = (
        flagged.filter("NOT goes").groupBy("doc_id").agg(max_by("row", "row.text"))
    )
    unflagged = flagged.filter("goes IS NULL").select("doc_id", "row")
    return unflagged.union(deduplicated).select("row.*")


def _attach_component_ids(join_result: _SelfJoinResult) -> DataFrame:
    component_id = coalesce("component", "doc_id").alias("component_id")
    return join_result.components.attach(join_result.sizes).select(
        "doc_id", "n_shingles", component_id
    )


def _self_join(
    documents: DataFrame, width: int, percent: int, tile_shingles: int
) -> _SelfJoinResult:
    if width < 1 or tile_shingles < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "Need positive shingle and tile sizes, and a percentage from 1 to 100"
        )
    texts = documents.select(col("doc_id").cast("long"), "text")
    sizes, total_shingles = checkpoint_with_total(
        map_blocks(texts, partial(_sizes, width), "doc_id long, n_shingles long"),
        col("n_shingles"),
    )
    texts = texts.filter("doc_id IS NOT NULL")
    candidate_ids = _find_candidate_ids(
        sizes, count_unique_shingles(texts, width, total_shingles), percent
    )
    sets, duplicates = _deduplicate_shingle_sets(
        texts.join(candidate_ids, "doc_id", "semi"), width
    )

    members, has_split_blocks = checkpoint_with_total(
        _assign_tiles(_assign_blocks(sets, percent), tile_shingles), col("tiles") - 1
    )
    links = duplicates.drop("digest").union(
        _probe_tiles(_build_intra_tile_probes(members), sets, percent)
    )
    components = _build_component_lookup(links)
    if has_split_blocks:
        probes = _build_cross_tile_probes(
            members.filter("tiles > 1"), components, tile_shingles
        )
        links, n_new_links = checkpoint_with_total(
            _probe_tiles(probes, sets, percent), lit(1)
        )
        if n_new_links:
            components = _build_component_lookup(components.table.union(links))
    return _SelfJoinResult(sizes, sets, duplicates, members, components)


def _sizes(width: int, block: pa.RecordBatch) -> BatchData:
    return {
        "doc_id": block["doc_id"],
        "n_shingles": np.diff(build_shingle_sets(block["text"], width)[1]),
    }


def _find_candidate_ids(
    sizes: DataFrame, unique_counts: DataFrame, percent: int
) -> DataFrame:
    """Return doc_ids that share enough shingles with the rest of the corpus or have multiple rows."""
    doc_stats = sizes.filter("n_shingles > 0").groupBy("doc_id")
    doc_stats = doc_stats.agg(
        F.max("n_shingles").alias("size"), count("*").alias("rows")
    )
    n_shared = col("size") - coalesce("n_unshared", lit(0))
    is_candidate = (100 * n_shared >= percent * col("size")) | (col("rows") > 1)
    candidate_ids = (
        doc_stats.join(unique_counts, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id")
    )
    return broadcast_if_small(store(candidate_ids))


def _deduplicate_shingle_sets(
    texts: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct sets as (set_id, doc_id, shingles) and links from duplicates to that doc_id."""
    schema = "doc_id long, digest binary, shingles array<long>"
    shingled = store(map_blocks(texts, partial(_shingle_block, width), schema))
    sets = shingled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    sets = store(sets.withColumn("set_id", monotonically_increasing_id()))
    canonical = sets.filter("copies > 1").select(
        "digest", "copies", col("doc_id").alias("component")
    )
    duplicates = LookupTable(canonical, "digest", "copies").attach(
        shingled.select("doc_id", "digest"), "inner"
    )
    return sets, duplicates.select("doc_id", "digest", "component")


def _shingle_block(width: int, block: pa.RecordBatch) -> BatchData:
    hashes, offsets = build_shingle_sets(block["text"], width)
    digests = [
        hashlib.sha256(hashes[start:end]).digest() for start, end in pairwise(offsets)
    ]
    return {
        "doc_id": block["doc_id"],
        "digest": digests,
        "shingles": to_lists(hashes, offsets),
    }


def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return (leader, set_id, doc_id, size) such that any two similar sets share a block leader."""
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("set_id", size, explode("shingles").alias("shingle"))
    frequencies = store(postings.groupBy("shingle").count().filter("count > 1"))
    # Prefix filter: a match shares at least `percent` of a set's shingles, so at least one shared
    # shingle falls at or beyond that rank in descending frequency order.
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    rank = row_number().over(frequency_window).cast("long")
    shared = salted_join(postings, frequencies, "shingle", "inner", "count")
    prefixes = shared.withColumn("place", rank).filter(
        100 * col("place") >= percent * col("size")
    )
    prefixes = store(prefixes.select("set_id", "shingle"))

    leaders = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("leader"), count("*").alias("n")
    )
    with_leaders = salted_join(
        prefixes, store(leaders.filter("n > 1")), "shingle", "inner", "n"
    )
    members = with_leaders.select("leader", "set_id").distinct()
    return store(members.join(sets.select("set_id", "doc_id", size), "set_id"))


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Add the block's tile count (`tiles`) and the assigned tile (`tile`) to each member."""
    tile_counts = LookupTable(
        _count_tiles(members, tile_shingles, "tiles"), "leader", "members"
    )
    return (
        tile_counts.attach(members)
        .drop("members")
        .withColumn("tile", _hash_bucket("tiles"))
    )


def _count_tiles(members: DataFrame, tile_shingles: int, output_col: str) -> DataFrame:
    n_members = count("*")
    n_tiles = ceil(greatest(F.sum("size") / tile_shingles, n_members / _SETS_PER_TILE))
    return members.groupBy("leader").agg(
        least(n_tiles, n_members).alias(output_col), n_members.alias("members")
    )


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(count_col))


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _build_intra_tile_probes(members: DataFrame) -> DataFrame:
    """Make each set probe its own tile. The leader probes all tiles to connect near-duplicates."""
    target_tiles = when(
        col("set_id") == col("leader"), _all_buckets("tiles")
    ).otherwise(array("tile"))
    probes = members.withColumn("tile", explode(target_tiles))
    return probes.withColumns(
        {"party": lit(0), "component": col("doc_id"), "probes": lit(True)}
    )


def _build_cross_tile_probes(
    members: DataFrame, components: LookupTable, tile_shingles: int
) -> DataFrame:
    """Make sets outside their block's largest component probe all its tiles, in bounded batches."""
    members = components.attach(members).withColumn(
        "component", coalesce("component", "doc_id")
    )
    component_sizes = members.groupBy("leader", "component").count().groupBy("leader")
    largest = LookupTable(
        component_sizes.agg(max_by("component", "count").alias("largest")), "leader"
    )
    probe_sets = largest.attach(members).filter("component != largest").drop("largest")
    batch_counts = LookupTable(
        _count_tiles(probe_sets, tile_shingles, "parties"), "leader"
    )
    build_side = batch_counts.attach(members, "inner").withColumn(
        "party", explode(_all_buckets("parties"))
    )
    probe_side = batch_counts.attach(probe_sets, "inner").withColumn(
        "party", _hash_bucket("parties")
    )
    probe_side = probe_side.withColumn("tile", explode(_all_buckets("tiles")))
    return build_side.withColumn("probes", lit(False)).unionByName(
        probe_side.withColumn("probes", lit(True))
    )


def _probe_tiles(assignments: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    keys = ["leader", "tile", "party"]
    assignments = assignments.select(*keys, "set_id", "component", "probes")
    with_shingles = assignments.join(sets.select("set_id", "shingles"), "set_id")
    return map_groups(
        with_shingles,
        keys,
        partial(_merge_tile_components, percent),
        "doc_id long, component long",
    )


def _merge_tile_components(percent: int, tile: pa.RecordBatch) -> BatchData:
    """Merge the components of similar sets in a tile, skipping pairs that are already connected."""
    tree = CountTree(*from_lists(tile["shingles"]))
    initial_component = tile["component"].to_numpy()
    component = initial_component.copy()
    unprobed = np.ones(len(tile), bool)
    for probe in np.flatnonzero(tile["probes"].to_numpy(zero_copy_only=False)):
        unprobed[probe] = False
        matches = tree.similar(
            probe, percent, unprobed & (component != component[probe])
        )
        if len(matches):
            merged = component[np.append(matches, probe)]
            component[np.isin(component, merged)] = merged.min()
    changed = component != initial_component
    return {"doc_id": initial_component[changed], "component": component[changed]}


def _count_links_between_sets(join_result: _SelfJoinResult, percent: int) -> DataFrame:
    """Return partial (digest, n_links) counts by comparing each pair of tiles in a block once."""
    leaders = join_result.members.groupBy("set_id").agg(
        collect_list("leader").alias("leaders")
    )
    sets = join_result.sets.drop("doc_id").join(leaders, "set_id")
    tile_pair = least("tile", "other").alias("low"), greatest("tile", "other").alias(
        "high"
    )
    assignments = join_result.members.withColumn(
        "other", explode(_all_buckets("tiles"))
    )
    with_shingles = assignments.select("set_id", "leader", "tile", *tile_pair).join(
        sets, "set_id"
    )
    count_links = partial(_count_tile_pair_links, percent)
    return map_groups(
        with_shingles,
        ["leader", "low", "high"],
        count_links,
        "digest binary, n_links long",
    )


def _count_tile_pair_links(percent: int, meeting: pa.RecordBatch) -> BatchData:
    """Count links in a tile pair. Sets sharing several blocks count only under the lowest leader."""
    tree = CountTree(*from_lists(meeting["shingles"]))
    leaders, offsets = from_lists(meeting["leaders"])
    row_indices = offsets_to_row_indices(offsets)
    tile = meeting["tile"].to_numpy()
    copies = meeting["copies"].to_numpy()
    leader, low, high = (meeting[key][0].as_py() for key in ("leader", "low", "high"))
    n_links = np.zeros(len(meeting), np.int64)
    for probe, probe_leaders in enumerate(np.split(leaders, offsets[1:-1])):
        candidate_mask = (tile != tile[probe]) | (low == high)
        candidate_mask[: probe + 1] = False
        candidate_mask[
            row_indices[np.isin(leaders, probe_leaders[probe_leaders < leader])]
        ] = False
        matches = tree.similar(probe, percent, candidate_mask)
        n_links[probe] += copies[matches].sum()
        n_links[matches] += copies[probe]
    linked = np.flatnonzero(n_links)
    return {"digest": meeting["digest"].take(linked), "n_links": n_links[linked]}


def _build_component_lookup(links: DataFrame) -> LookupTable:
    components = connected_components(links, "doc_id", "component")
    return LookupTable(components.withColumnRenamed("node", "doc_id"), "doc_id")
