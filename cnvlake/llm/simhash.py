"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and binary trie self-joins.

Fingerprints are deduplicated, then split into more bit blocks than the maximum Hamming distance, so any two
matches agree exactly on some combination of blocks (Manku et al. 2007). Each combination has a trie that
branches on those blocks first and requires an exact match on them. Its subtrees can therefore be self-joined
independently (`hamming_trie`). Each task returns a spanning forest of its matches rather than all pairs.
"""

from functools import partial
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import exprs, over
from cnvlake.llm.arrays import from_lists
from cnvlake.llm.corpus import TEXT, row_key, wrap_rows
from cnvlake.llm.hamming_trie import Tries
from cnvlake.llm.tasks import split_by_size, map_batches
from cnvlake.operators.components import connected_components
from cnvlake.operators.lookup import Lookup
from cnvlake.session import (
    checkpoint,
    checkpoint_with_total,
    ship_package,
    shuffle_partitions,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SUBTREE_LEAVES = 1 << 14

# Target subtree size, assuming random fingerprints. Tries are added until subtrees shrink to this size.
_TARGET_LEAVES = 1024
_MAX_TRIE_COUNT = 128
# Log2 of the branching factor of the tree built over a skewed subtree's runs.
_BRANCH_BITS = 3
_LEAVES_PER_BATCH = 1 << 16
_SHINGLES_PER_BATCH = 1 << 15


def simhash_components(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    subtree_leaves: int = SUBTREE_LEAVES,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each input row.

    Fingerprints match if their Hamming distance is at most `max_distance`. `component_id` is the smallest ID in
    the connected component, including the row's own. All matches are found; `subtree_leaves` only bounds task size.

    Null, empty and blank texts have fingerprint zero and are matched normally. Texts are never truncated.
    Duplicate rows and rows sharing an ID each get their own result. A component whose IDs are all null has a
    null `component_id`. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    fingerprints_df = checkpoint(
        docs.select(
            F.expr("bigint(doc_id) AS doc_id"), _fingerprint_column(shingle_words)
        )
    )
    labelled_df = _with_component_min(
        fingerprints_df, "doc_id", max_distance, subtree_leaves
    )
    return labelled_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the first document of each component (see `simhash_components`), preserving all columns.

    Documents are ordered by ID, nulls last. Rows with the same ID and text are kept or dropped together.
    """
    ship_package(docs.sparkSession)
    fingerprints_df = checkpoint(
        docs.select(row_key(), _fingerprint_column(shingle_words))
    )
    duplicates_df = (
        _with_component_min(fingerprints_df, "key", max_distance, SUBTREE_LEAVES)
        .where("key != first")
        .select("key")
    )
    return Lookup(duplicates_df, ["key"]).join(wrap_rows(docs), "anti").select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes, including repeats.

    Lowercasing and whitespace splitting are ASCII-only. A text under `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def build_fingerprint_edges(
    distinct_df: DataFrame,
    num_distinct: int,
    max_distance: int = MAX_DISTANCE,
    subtree_leaves: int = SUBTREE_LEAVES,
) -> DataFrame:
    """Return edges between `fingerprint` values that give the same connected components as all matching pairs."""
    if not 0 <= max_distance < 32 or subtree_leaves < 1:
        raise ValueError(
            "Expected 0 <= max_distance < 32, and at least one leaf for a subtree"
        )
    masks = ", ".join(
        f"{mask}L" for mask in _exact_match_masks(num_distinct, max_distance)
    )
    leaves_df = distinct_df.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    )
    leaves_df = leaves_df.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS subtree"
    )
    skewed_subtrees = Lookup(
        leaves_df.groupBy("subtree")
        .count()
        .where(f"count > {subtree_leaves}")
        .drop("count"),
        ["subtree"],
    )
    if not skewed_subtrees.is_empty:
        split_df = _split_skewed_subtrees(
            skewed_subtrees.join(leaves_df, "semi"), max_distance, subtree_leaves
        )
        leaves_df = skewed_subtrees.join(leaves_df, "anti").unionByName(split_df)
    subtrees_df = (
        leaves_df.groupBy("subtree")
        .agg(F.collect_set("fingerprint").alias("leaves"))
        .where("size(leaves) > 1")
    )
    return map_batches(
        subtrees_df.select("leaves"),
        partial(_find_spanning_edges, max_distance),
        "one bigint, other bigint",
        lambda batch: split_by_size(
            batch, pc.list_value_length(batch["leaves"]), _LEAVES_PER_BATCH
        ),
    )


def find_candidate_run_pairs(runs_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair each `run` with every `other_run` in its `subtree` that may contain a match.

    Each pair includes the other run's common bits: the `ones` and `zeros` shared by all of its leaves.
    Adjacent runs are grouped into a tree that is traversed with one join per level, pruning node pairs whose
    distance must exceed `max_distance`. This avoids a cross join and spreads each subtree across tasks.
    """
    ranked_df = checkpoint(
        runs_df.selectExpr("*", f"row_number() {over(['subtree'], 'run')} - 1 AS place")
    )
    height = ranked_df.selectExpr("greatest(max(place), 1)").first()[0].bit_length()
    pairs_df = ranked_df.where("place = 0").selectExpr(
        "subtree", "0 AS node", "0 AS other_node"
    )
    for shift in reversed(range(0, height, _BRANCH_BITS)):
        nodes_df = ranked_df.groupBy(
            "subtree", F.expr(f"place >> {shift} AS node")
        ).agg(
            *exprs(
                "min(run) AS run", "bit_and(ones) AS ones", "bit_and(zeros) AS zeros"
            )
        )
        nodes_df = nodes_df.selectExpr("*", f"node >> {_BRANCH_BITS} AS parent")
        other_nodes_df = nodes_df.toDF(
            "subtree", *(f"other_{name}" for name in nodes_df.columns[1:])
        )
        pairs_df = (
            pairs_df.selectExpr(
                "subtree", "node AS parent", "other_node AS other_parent"
            )
            # A few pairs fan out to many children, so AQE must not coalesce their partitions by size.
            .repartition(shuffle_partitions(runs_df.sparkSession), "subtree", "parent")
            .join(nodes_df, ["subtree", "parent"])
            .join(other_nodes_df, ["subtree", "other_parent"])
            .where(
                f"bit_count(ones & other_zeros | zeros & other_ones) <= {max_distance}"
            )
        )
    return pairs_df.select("subtree", "run", "other_run", "other_ones", "other_zeros")


def _fingerprint_column(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("bigint")
    def compute_fingerprints(column: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in column), pa.int64()
        )

    return compute_fingerprints(F.expr(f"binary({TEXT})")).alias("fingerprint")


def _with_component_min(
    fingerprints_df: DataFrame, value_col: str, max_distance: int, subtree_leaves: int
) -> DataFrame:
    """Add a `first` column with the minimum `value_col` in each row's component, or null for singletons."""
    grouped_df = fingerprints_df.groupBy("fingerprint").agg(
        *exprs(f"min({value_col}) AS own", "count(*) > 1 AS is_shared")
    )
    distinct_df, num_distinct = checkpoint_with_total(grouped_df, "1L")
    edges_df = checkpoint(
        build_fingerprint_edges(
            distinct_df, num_distinct, max_distance, subtree_leaves
        ).distinct()
    )
    members_df = checkpoint(
        distinct_df.join(
            connected_components(edges_df).toDF("fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .where("is_shared OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "own", "coalesce(component, fingerprint) AS component"
        )
    )
    component_mins = Lookup(
        members_df.groupBy("component").agg(F.min("own").alias("first")), ["component"]
    )
    return Lookup(
        component_mins.join(members_df).select("fingerprint", "first"), ["fingerprint"]
    ).join(fingerprints_df, "left")


def _exact_match_masks(num_distinct: int, max_distance: int) -> list[int]:
    """Return each trie's mask of bits that must match exactly, covering all but `max_distance` blocks."""
    for num_blocks in count(max_distance + 1):
        block_bits = 64 // num_blocks
        meets_target = (
            num_distinct >> block_bits * (num_blocks - max_distance) <= _TARGET_LEAVES
        )
        if meets_target or comb(num_blocks + 1, max_distance) > _MAX_TRIE_COUNT:
            break
    block_masks = [(1 << block_bits) - 1 << block_bits * i for i in range(num_blocks)]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_skewed_subtrees(
    leaves_df: DataFrame, max_distance: int, leaves_per_run: int
) -> DataFrame:
    """Split skewed subtrees into runs of adjacent leaves and create a subtree for each candidate run pair.

    A leaf is replicated to a pair only if it is within `max_distance` of the other run's common bits.
    """
    sorted_df = leaves_df.orderBy("subtree", "fingerprint")
    sorted_df = checkpoint(
        sorted_df.selectExpr(
            "*", f"monotonically_increasing_id() DIV {leaves_per_run} AS run"
        )
    )
    common_bits = exprs("bit_and(fingerprint) AS ones", "~bit_or(fingerprint) AS zeros")
    run_pairs = Lookup(
        find_candidate_run_pairs(
            sorted_df.groupBy("subtree", "run").agg(*common_bits), max_distance
        ),
        ["subtree", "run"],
    )
    within_distance = f"bit_count(fingerprint & other_zeros | ~fingerprint & other_ones) <= {max_distance}"
    return run_pairs.join(
        sorted_df, where=within_distance, may_be_skewed=False
    ).selectExpr(
        "fingerprint",
        "xxhash64(subtree, least(run, other_run), greatest(run, other_run)) AS subtree",
    )


def _find_spanning_edges(max_distance: int, batch: pa.RecordBatch) -> dict:
    tries = Tries(*from_lists(batch["leaves"]))
    representatives = tries.leaves[tries.self_join(max_distance)]
    has_edge = representatives != tries.leaves
    return {"one": representatives[has_edge], "other": tries.leaves[has_edge]}
