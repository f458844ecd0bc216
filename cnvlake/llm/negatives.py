"""Hard negative mining for contrastive training: find rows with another label that score nearly as high as a positive.

Candidates are split into blocks of bounded size, and each task builds a cover tree over its block. Each anchor first
searches the blocks containing its label for positives, then searches all blocks with one score window per positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import over
from cnvlake.llm.cover_tree import CoverTree, TopKBuffer
from cnvlake.llm.vectors import (
    BLOCK_VALUES,
    LONG,
    VectorTable,
    assign_single_cell,
    with_cell_block_counts,
    map_tiles,
    matrix,
    require_integer_vectors,
)
from cnvlake.session import checkpoint, shuffle_partitions

_ANCHORS_PER_TRAVERSAL = 1024
_HITS_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
_UNBOUNDED_SCORE_WINDOW = f"array(struct(0L AS positive_id, 0L AS positive_score, {LONG.min}L AS low, {LONG.max}L AS high))"


@dataclass(frozen=True)
class MiningConfig:
    """Number of `positives` per anchor and `negatives` per positive, and the score window for negatives.

    The window bounds are percentages of the positive's score.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "Expected positive counts and 0 <= lowest_percent <= highest_percent <= 100"
            )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets.

    The output columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`.

    Both inputs need `vec_id`, an integer `embedding` and a `label`. Candidates are ranked by descending exact
    inner product with the anchor, with ties broken by the smaller id. Positives are the top-ranked rows with
    the anchor's label, excluding the anchor itself. A positive's negatives are the top-ranked rows with other
    labels that score between `lowest_percent` and `highest_percent` percent of the positive's score. There may
    be fewer positives or negatives than requested, or none.

    Rows with a null label are excluded; see `vectors.VectorTable` for how other nulls, duplicate ids and
    mismatched dimensions are handled. Scores are clamped to the bigint range. Other columns are ignored,
    regardless of name. An empty input returns no rows. `block_values` does not affect the result.
    """
    require_integer_vectors(anchors, candidates)
    anchor_table, candidate_table = (
        VectorTable(
            df.selectExpr("vec_id", "embedding", "string(label) AS label"),
            "label IS NOT NULL",
            ["label"],
        )
        for df in (anchors, candidates)
    )
    width = max(anchor_table.width, candidate_table.width)
    block_rows = max(block_values // width, 1)

    def find_top_k(inputs: list[DataFrame], same_label: bool, k: int) -> DataFrame:
        hits = map_tiles(
            *inputs, partial(_search_candidates, width, same_label, k), _HITS_SCHEMA
        )
        rank_expr = f"row_number() {over(['anchor_id', 'positive_id'], 'score DESC, vec_id')} AS rank"
        return hits.selectExpr("*", rank_expr).where(f"rank <= {k}")

    n_cells = max(
        2 * candidate_table.count // block_rows,
        shuffle_partitions(anchors.sparkSession),
    )
    cell = f"pmod(xxhash64(label), {n_cells}) AS cell"
    by_label = anchor_table.rows.selectExpr(
        "*", f"{_UNBOUNDED_SCORE_WINDOW} AS windows", cell
    ), candidate_table.rows.selectExpr("*", cell)
    positives = find_top_k(
        with_cell_block_counts(*by_label, block_rows), True, config.positives
    )

    one_percent = "CAST(score AS decimal(19)) * 0.01"
    low = f"ceil({one_percent} * {config.lowest_percent})"
    high = f"floor({one_percent} * {config.highest_percent})"
    window_expr = f"struct(vec_id AS positive_id, score AS positive_score, bigint({low}) AS low, bigint({high}) AS high)"
    score_windows = (
        positives.groupBy("anchor_id")
        .agg(F.expr(f"collect_list({window_expr})"))
        .toDF("vec_id", "windows")
    )
    anchors_with_windows = checkpoint(anchor_table.rows.join(score_windows, "vec_id"))
    negatives = find_top_k(
        assign_single_cell(
            anchors_with_windows,
            anchor_table.count,
            candidate_table,
            width,
            block_values,
        ),
        False,
        config.negatives,
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _search_candidates(
    width: int, same_label: bool, k: int, anchors: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Find the top `k` candidates in each of the anchors' score `windows`.

    Candidates must share the anchor's label if `same_label` is true, and have a different label otherwise.
    """
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].combine_chunks().dictionary_encode()
    tree = CoverTree(matrix(candidates["embedding"], width))
    label_codes = labels.indices.to_numpy()

    def search_batch(batch: pa.RecordBatch) -> dict:
        anchor_ids = batch["vec_id"].to_numpy()
        anchor_codes = (
            pc.index_in(batch["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        positive_ids, positive_scores, lower_bounds, upper_bounds = _pad_windows(
            batch["windows"]
        )
        top_k = TopKBuffer(lower_bounds, upper_bounds, k)
        tree.search(
            matrix(batch["embedding"], width),
            top_k,
            lambda anchor, row: (
                (anchor_codes[anchor] == label_codes[row]) == same_label
            )
            & (anchor_ids[anchor] != ids[row]),
        )
        anchor, window, row, score = top_k.entries()
        return {
            "anchor_id": anchor_ids[anchor],
            "positive_id": positive_ids[anchor, window],
            "positive_score": positive_scores[anchor, window],
            "vec_id": ids[row],
            "score": score,
        }

    return map(search_batch, anchors.to_batches(_ANCHORS_PER_TRAVERSAL))


def _pad_windows(windows: pa.ListArray) -> np.ndarray:
    """Return the four window fields as (anchors, windows) matrices, padding shorter rows with empty windows."""
    counts = pc.list_value_length(windows).to_numpy()
    fields = np.tile(
        np.array([0, 0, LONG.max, LONG.min])[:, None, None],
        (1, len(counts), counts.max()),
    )
    fields[:, np.arange(counts.max()) < counts[:, None]] = [
        field.to_numpy() for field in windows.flatten().flatten()
    ]
    return fields
