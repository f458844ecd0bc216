"""Jaccard similarity self-join on word shingles, and near-duplicate clustering.

1. Compute a MinHash sketch of each text. Texts with identical shingle sets become one weighted node.
2. Select nodes that share a bucket as candidates. Each is assigned to one cell, its largest bucket, and
   cells are split into blocks of bounded size. Two blocks form a tile only if they share a bucket,
   so every candidate pair is evaluated exactly once and is never materialised as a row.
3. Prune each tile's pairs with the Bayesian test, using only the sketches.
4. Re-read only the texts that remain in a candidate pair, and verify those pairs exactly.
   Each tile outputs link counts and a spanning forest.

The number of tiles would grow quadratically for a large group of near duplicates. However, Jaccard distance
is a metric, so nodes within half the maximum distance of the group's consensus are all similar to
each other. They form a clique, whose links are counted without pairwise comparisons.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cnvlake.llm.arrays import lengths_to_offsets, from_binaries, to_binaries, to_lists
from cnvlake.llm.corpus import KEY_TYPE, row_key, texts, wrap_rows
from cnvlake.llm.minhash import SKETCH_VALUES, Similarity, bitsets
from cnvlake.llm.tasks import map_groups, map_texts
from cnvlake.operators.components import connected_components
from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint

BLOCK_NODES = 1024
# A node occupies one slot in a block, plus one more for each multiple of this many shingles.
_SHINGLES_PER_SLOT = 1024
_CONSENSUS_SAMPLE_SIZE = 31
_TILE_KEY = ["low_block", "high_block"]


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `class_size` and `n_links` for each input row.

    `n_links` counts the other rows that are similar to this one. A cluster is a connected component,
    and `class_id` is its smallest `doc_id`; a row without links is a singleton cluster. Every link is
    verified exactly, and the false negative rate is on the order of `similarity.tolerance`. `block_nodes`
    only controls task size.

    Case and whitespace type are ignored, and a text shorter than one shingle is compared as a whole.
    Null, empty and blank texts are duplicates of each other. Every row counts as a document, so duplicate
    rows are linked; `class_id` is null only if no member has an id. All shingles are used, regardless
    of text length. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    clusters = _cluster_documents(docs, similarity, block_nodes)
    return clusters.selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_join` cluster, once even if it is duplicated.

    All columns are preserved regardless of name.
    """
    linked = _cluster_documents(docs, similarity, block_nodes).where("class_size > 1")
    key_counts = linked.groupBy("key", F.expr("key = leader AS is_leader")).count()
    duplicate_keys = Lookup(
        key_counts.where("NOT is_leader OR count > 1").drop("count"), ["key"]
    )
    deduplicated = duplicate_keys.join(wrap_rows(docs), "anti", may_be_skewed=False)
    duplicated_leaders = Lookup(duplicate_keys.table.where("is_leader"), ["key"])
    if not duplicated_leaders.is_empty:
        deduplicated = deduplicated.union(
            duplicated_leaders.join(
                wrap_rows(docs), "semi", may_be_skewed=False
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Return each row's `key` and `n_links`, with the `leader` key and `class_size` of its cluster."""
    keyed_texts = texts(docs, row_key()).drop("doc_id")
    schema = f"key {KEY_TYPE}, fingerprint binary, size bigint, buckets array<bigint>, sketch binary"
    sketches = checkpoint(
        map_texts(keyed_texts, partial(_sketch_batch, similarity), schema)
    )
    nodes = checkpoint(
        sketches.groupBy("fingerprint")
        .agg(
            F.expr("min(struct(key, size, buckets, sketch)) AS first"),
            F.expr("count(*) AS copies"),
        )
        .selectExpr(
            "monotonically_increasing_id() AS node", "fingerprint", "copies", "first.*"
        )
    )
    candidates = _with_cliques(
        _find_candidates(nodes), keyed_texts, similarity, block_nodes
    )
    links = checkpoint(
        _tile_links(candidates, keyed_texts, similarity, block_nodes).union(
            _clique_links(candidates)
        )
    )

    components = connected_components(
        links.where("node != root").select("root", "node")
    )
    labelled = checkpoint(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "fingerprint",
            "key",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("key").alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters_by_fingerprint = labelled.drop("key").join(
        checkpoint(clusters), "component"
    )
    return sketches.select("key", "fingerprint").join(
        clusters_by_fingerprint, "fingerprint"
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their shared `buckets`, the largest (`cell`) and its size (`crowd`)."""
    postings = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = Lookup(
        postings.groupBy("bucket").count().where("count > 1"), ["bucket"]
    )
    cell_assignments = (
        shared_buckets.join(postings)
        .groupBy("node")
        .agg(
            F.expr("collect_set(bucket) AS buckets"),
            F.expr("max(struct(count AS crowd, bucket AS cell)) AS home"),
        )
    )
    return checkpoint(
        cell_assignments.select("node", "buckets", "home.*").join(
            nodes.drop("buckets", "fingerprint"), "node"
        )
    )


def _with_cliques(
    candidates: DataFrame,
    keyed_texts: DataFrame,
    similarity: Similarity,
    block_nodes: int,
) -> DataFrame:
    """Reassign the nodes close to a large cell's consensus to a new cell, flagged with `is_clique`.

    The consensus is the set of shingles found in a majority of sampled members. Any set would give correct results.
    """
    large_cell_nodes = candidates.where(f"crowd > {block_nodes // 4}").select(
        "node", "key", "cell"
    )
    if large_cell_nodes.isEmpty():
        return candidates.withColumn("is_clique", F.lit(False))
    members = checkpoint(
        large_cell_nodes.join(
            _recompute_shingles(large_cell_nodes, keyed_texts, similarity), "key"
        )
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy("key.text_hash")
    )
    consensus = (
        members.withColumn("turn", sample_rank)
        .where(f"turn <= {_CONSENSUS_SAMPLE_SIZE}")
        .selectExpr("cell", "count(*) OVER (PARTITION BY cell) AS voters", "shingles")
        .selectExpr("cell", "voters", "explode(shingles) AS shingle")
        .groupBy("cell", "voters", "shingle")
        .count()
        .where("2 * count > voters")
        .groupBy("cell")
        .agg(F.expr("sort_array(collect_list(shingle)) AS centre"))
    )
    threshold = (1 + similarity.ratio) / 2
    clique_members = (
        Lookup(consensus, ["cell"])
        .join(members)
        .selectExpr("*", "bigint(size(array_intersect(shingles, centre))) AS common")
        .where(
            f"common * {threshold.denominator} >= (size(shingles) + size(centre) - common) * {threshold.numerator}"
        )
        .selectExpr("node", "xxhash64(centre) AS clique")
    )
    clique_columns = {
        "is_clique": F.expr("clique IS NOT NULL"),
        "cell": F.coalesce("clique", "cell"),
    }
    return checkpoint(
        candidates.join(clique_members, "node", "left").withColumns(clique_columns)
    )


def _clique_links(candidates: DataFrame) -> DataFrame:
    members = candidates.where("is_clique").select("cell", "node", "copies")
    cliques = members.groupBy("cell").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return (
        Lookup(cliques, ["cell"])
        .join(members)
        .selectExpr("node", "total - copies AS links", "root")
    )


def _tile_links(
    candidates: DataFrame,
    keyed_texts: DataFrame,
    similarity: Similarity,
    block_nodes: int,
) -> DataFrame:
    """Prune each tile's pairs using sketches, then verify the rest, recomputing shingles only for those texts."""
    schema = f"low_block long, high_block long, key {KEY_TYPE}, node long, copies long, slot int, partners binary"
    pruned_tiles = checkpoint(
        map_groups(
            _tiles(candidates, block_nodes),
            _TILE_KEY,
            partial(_prune_tile, similarity),
            schema,
        )
    )
    shingled = pruned_tiles.join(
        _recompute_shingles(pruned_tiles, keyed_texts, similarity), "key"
    ).drop("key")
    return map_groups(
        shingled,
        _TILE_KEY,
        partial(_verify_tile, similarity),
        "node bigint, links bigint, root bigint",
    )


def _tiles(candidates: DataFrame, block_nodes: int) -> DataFrame:
    """Replicate each node to the tiles that pair its block with every block of the cells it shares a bucket with.

    Each cell in a bucket is itself a bucket at least as large, so a bucket has at most sqrt(postings) cells.
    """
    num_blocks = F.expr(
        f"ceil(sum(1 + size DIV {_SHINGLES_PER_SLOT}) / {block_nodes}) AS blocks"
    )
    split_cells = Lookup(
        candidates.groupBy("cell").agg(num_blocks).where("blocks > 1"), ["cell"]
    )
    with_block_counts = split_cells.join(candidates, "left").withColumn(
        "blocks", F.expr("coalesce(blocks, 1)")
    )
    postings = with_block_counts.selectExpr(
        "node", "struct(cell, blocks) AS home", "explode(buckets) AS bucket"
    )
    cells_by_bucket = checkpoint(
        postings.groupBy("bucket")
        .agg(F.collect_set("home").alias("homes"))
        .where("size(homes) > 1")
    )
    cells_by_node = (
        postings.join(cells_by_bucket, "bucket")
        .groupBy("node")
        .agg(F.expr("array_distinct(flatten(collect_list(homes))) AS homes"))
    )
    return (
        with_block_counts.join(cells_by_node, "node", "left")
        .selectExpr(
            "* EXCEPT (homes)",
            "explode(coalesce(homes, array(struct(cell, blocks)))) AS other",
        )
        .where("NOT (is_clique AND other.cell = cell)")
        .selectExpr(
            "*",
            "xxhash64(cell, pmod(key.text_hash, blocks)) AS block",
            "explode(transform(sequence(0L, other.blocks - 1), number -> xxhash64(other.cell, number))) AS other_block",
        )
        .selectExpr(
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
            *("block", "key", "node", "copies", "buckets", "sketch"),
        )
    )


def _recompute_shingles(
    target_keys: DataFrame, keyed_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Re-read and shingle the texts for `target_keys`, which is cheaper than storing every shingle in the corpus."""

    def shingle_batch(batch):
        return {
            "key": batch["key"],
            "shingles": to_lists(*similarity.shingle_sets(batch["text"])),
        }

    target_texts = Lookup(target_keys.select("key").distinct(), ["key"]).join(
        keyed_texts, "semi", may_be_skewed=False
    )
    return map_texts(
        target_texts, shingle_batch, f"key {KEY_TYPE}, shingles array<bigint>"
    ).dropDuplicates(["key"])


def _sketch_batch(similarity: Similarity, batch: pa.RecordBatch) -> dict:
    shingles, offsets = similarity.shingle_sets(batch["text"])
    buckets, sketches = similarity.summaries(shingles, offsets)
    sizes = np.diff(offsets)
    return {
        "key": batch["key"],
        "fingerprint": [
            xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "size": sizes,
        "buckets": to_lists(
            buckets[sizes > 0].ravel(), lengths_to_offsets(sizes > 0) * similarity.bands
        ),
        "sketch": to_binaries(
            sketches.ravel(), np.arange(len(offsets)) * SKETCH_VALUES
        ),
    }


def _prune_tile(similarity: Similarity, tile: pa.Table) -> dict:
    """Return the nodes in pairs that pass the sketch test. `partners` is a bitmap of each later `slot` paired with a node."""
    tile = tile.sort_by("block")
    buckets = bitsets(tile["buckets"])
    sketches = from_binaries(tile["sketch"].combine_chunks())[0].reshape(len(tile), -1)
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    low_block_size = np.count_nonzero(
        tile["block"].to_numpy() == tile["low_block"][0].as_py()
    )
    is_pair = np.zeros((len(tile), len(tile)), bool)
    for row in range(low_block_size):
        start = row + 1 if is_diagonal else low_block_size
        candidate_rows = start + np.flatnonzero(
            (buckets[start:] & buckets[row]).any(axis=1)
        )
        is_pair[row, similarity.plausible(sketches, row, candidate_rows)] = True
    slots = np.flatnonzero(is_pair.any(axis=0) | is_pair.any(axis=1))
    columns = {
        name: tile[name].take(slots) for name in (*_TILE_KEY, "key", "node", "copies")
    }
    return columns | {
        "slot": slots,
        "partners": list(map(bytes, np.packbits(is_pair[slots], axis=1))),
    }


def _verify_tile(similarity: Similarity, tile: pa.Table) -> dict:
    """Verify a tile's pairs exactly, and return the linked row count and component root of each linked node."""
    shingles = bitsets(tile["shingles"])
    sizes = (
        tile["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    )
    nodes, copies, slots = (
        tile[name].to_numpy() for name in ("node", "copies", "slot")
    )
    is_link = np.zeros((len(tile), len(tile)), bool)
    for row, candidate_bitmap in enumerate(tile["partners"].to_pylist()):
        candidate_rows = np.flatnonzero(
            np.unpackbits(np.frombuffer(candidate_bitmap, np.uint8))[slots]
        )
        intersection_sizes = np.bitwise_count(
            shingles[candidate_rows] & shingles[row]
        ).sum(axis=1, dtype=np.int64)
        is_link[row, candidate_rows] = similarity.is_reached(
            intersection_sizes, sizes[row], sizes[candidate_rows]
        )
    is_link |= is_link.T
    links = is_link @ copies
    return {
        "node": nodes[links > 0],
        "links": links[links > 0],
        "root": _find_component_roots(is_link, nodes)[links > 0],
    }


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, using breadth-first search."""
    roots = np.full(len(nodes), -1)
    for start in np.argsort(nodes):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
