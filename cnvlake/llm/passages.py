"""Find and remove passages that are exact or near duplicates of an earlier document.

1. Deduplicate identical texts, keeping the first copy.
2. Use every word k-mer of the remaining texts as a seed and join it to its first occurrence in the corpus
   (`seed_index`), so a passage in n documents produces n - 1 document pairs rather than n^2 / 2.
3. Chain the matches of each pair (`chaining`). This filters out random matches and chains that provably
   have too few shared seeds around them.
4. Join the source excerpt around each remaining chain to the duplicate document and align the two.
5. A passage's seeds may first occur in different documents, none of which contains the whole passage. To handle
   this, repeat the join using as seeds the windows that consist of shared seeds but were not aligned.
6. Pair edited copies with such a passage using `hidden_sources`, then chain and align them in the same way.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.llm import hidden_sources
from cnvlake.llm.arrays import from_lists, concat_ranges, to_binaries, window_sums
from cnvlake.llm.chaining import Match, PassageConfig, align_chain, best_chains
from cnvlake.llm.corpus import deduplicate_texts_by_id, row_key, with_text, wrap_rows
from cnvlake.llm.seed_index import (
    ShuffleConfig,
    Runs,
    find_first_occurrence_runs,
    map_runs,
)
from cnvlake.llm.tasks import map_batches, map_texts
from cnvlake.llm.words import hash_words, span_hashes
from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint, checkpoint_with_total, shuffle_partitions

_PASSAGES_SCHEMA = (
    "doc_id bigint, start_word int, end_word int, "
    "source_doc_id bigint, source_start_word int, source_end_word int, n_edits int"
)
_CHAINS_SCHEMA = "doc_id bigint, source bigint, start int, end int, matches array<int>"
# Round excerpt bounds to multiples of this value so that all copies of a passage request the same excerpt.
_EXCERPT_GRID = 8
# A single seed is usually a common phrase, so first-occurrence chains need this multiple of its score to be aligned.
_MIN_CHAIN_SCORE_FACTOR = 1.5
# At this hash width, about one short seed in ten thousand collides. Alignment rejects these false positives.
_SHORT_SEED_BITS = 32
_WINDOW_SEED_BITS = 63
_WORD_HASH = np.dtype(np.uint32)
_WORD = re.compile(r"\S+\s*")


def find_passages(
    docs: DataFrame,
    repeats: PassageConfig = PassageConfig(),
    shuffle_config: ShuffleConfig = ShuffleConfig(),
) -> DataFrame:
    """Return one row per passage of `doc_id` that duplicates a passage of `source_doc_id`, the smaller id.

    Both spans are given as `start_word` and `end_word`, zero-based and end-exclusive. `n_edits` counts
    word substitutions, insertions and deletions. Passages within a document may overlap. Regardless of the
    seeds, every run of `min_words` words shared by several documents is covered in all but at most one of
    them. An edited copy retains enough seeds for a chain wherever the edits occur. It can still be missed
    if nearly all of those seeds also occur before its source, unless `repeats` enables exhaustive search.

    Matching ignores case, whitespace differences and repeats within a document. Null, empty and short texts
    have no passages, and long texts are not truncated. Ties between sources go to the smallest id.
    Rows with a null id are skipped, and rows that share an id are treated as one document
    (`corpus.deduplicate_texts_by_id`). Other columns are ignored regardless of name. Empty input returns no rows.
    """
    return _compute_passages(deduplicate_texts_by_id(docs), repeats, shuffle_config)


def remove_passages(
    docs: DataFrame, repeats: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the words covered by `find_passages` from `docs`, preserving all rows, columns and null texts."""
    unique_docs = deduplicate_texts_by_id(docs)
    removal_spans = _spans_by_document(
        _compute_passages(unique_docs, repeats, ShuffleConfig())
    ).join(unique_docs.select("doc_id", row_key()), "doc_id")

    @F.arrow_udf("string")
    def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), doc_spans.as_py()) for text, doc_spans in zip(column, spans)
        )
        return pa.array(
            (text and _remove_word_spans(text, doc_spans) for text, doc_spans in pairs),
            pa.string(),
        )

    text = F.col("row.text").cast("string")
    rows = Lookup(removal_spans.select("key", "spans"), ["key"]).join(
        wrap_rows(docs), "left", may_be_skewed=False
    )
    rows = rows.withColumn(
        "text",
        F.coalesce(
            remove_spans(F.when(F.col("spans").isNotNull(), text), "spans"), text
        ),
    )
    return rows.select(
        with_text(F.col("row"), F.col("text"), docs.columns).alias("row")
    ).select("row.*")


def _compute_passages(
    docs: DataFrame, repeats: PassageConfig, shuffle_config: ShuffleConfig
) -> DataFrame:
    digests = docs.selectExpr(
        "doc_id", "unhex(md5(text)) AS digest", "octet_length(text) AS size"
    )
    digests, text_bytes = checkpoint_with_total(digests, "size")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")
    )
    duplicates = Lookup(groups.where("source < last"), ["digest"]).join(
        digests, where="source < doc_id"
    )
    duplicates = Lookup(duplicates.select("doc_id", "source"), ["doc_id"])

    unique_docs = duplicates.join(docs, "anti", may_be_skewed=False)
    runs = checkpoint(
        find_first_occurrence_runs(
            unique_docs,
            text_bytes,
            partial(_short_seeds, repeats),
            _SHORT_SEED_BITS,
            shuffle_config,
        )
    )
    passages = _align_chains(
        map_runs(runs, partial(_chain_first_occurrences, repeats), _CHAINS_SCHEMA),
        docs,
        repeats,
    )
    passages = passages.union(
        _find_exact_window_matches(
            _with_spans(runs, passages), docs, repeats, shuffle_config
        )
    )
    passages = _with_hidden_sources(passages, runs, docs, repeats).union(
        _full_duplicate_passages(duplicates.table, docs, repeats)
    )

    earliest_source = F.expr(
        "min(struct(source_doc_id, source_start_word, source_end_word, n_edits)) AS source"
    )
    return (
        passages.groupBy("doc_id", "start_word", "end_word")
        .agg(earliest_source)
        .selectExpr("* EXCEPT (source)", "source.*")
    )


def _full_duplicate_passages(
    duplicates: DataFrame, docs: DataFrame, repeats: PassageConfig
) -> DataFrame:
    word_count_expr = f"int(length(words) DIV {_WORD_HASH.itemsize}) AS n_words"
    word_counts = _words(docs, duplicates.select("source")).selectExpr(
        "doc_id AS source", word_count_expr
    )
    eligible_sources = Lookup(
        word_counts.where(f"n_words >= {repeats.min_words}"), ["source"]
    )
    return eligible_sources.join(duplicates).selectExpr(
        "doc_id", "0", "n_words", "source", "0", "n_words", "0"
    )


def _align_chains(
    chains: DataFrame, docs: DataFrame, repeats: PassageConfig
) -> DataFrame:
    """Align chains, extracting each source excerpt only once and without reshuffling the duplicates' words."""
    chains = checkpoint(chains)
    # Both joins reuse this shuffle. Alignment is expensive relative to its input size, so avoid coalescing partitions.
    words = (
        _words(docs, _explode_pair_doc_ids(chains))
        .repartition(shuffle_partitions(docs.sparkSession), "doc_id")
        .hint("merge")
    )
    join_keys = ["source", "start", "end"]
    excerpt_expr = f"substring(words, {_WORD_HASH.itemsize} * start + 1, {_WORD_HASH.itemsize} * (end - start)) AS excerpt"
    excerpts = (
        chains.select(*join_keys)
        .distinct()
        .join(words, F.expr("source = doc_id"))
        .selectExpr(*join_keys, excerpt_expr)
    )
    chains_agg = F.expr(
        "collect_list(struct(source, start, matches, excerpt)) AS chains"
    )
    chains_by_doc = (
        chains.join(excerpts.hint("merge"), join_keys).groupBy("doc_id").agg(chains_agg)
    )
    return checkpoint(
        map_batches(
            chains_by_doc.join(words, "doc_id"),
            partial(_align_batch, repeats),
            _PASSAGES_SCHEMA,
        )
    )


def _find_exact_window_matches(
    runs_with_spans: DataFrame,
    docs: DataFrame,
    repeats: PassageConfig,
    shuffle_config: ShuffleConfig,
) -> DataFrame:
    uncovered_windows = map_batches(
        runs_with_spans,
        partial(_find_uncovered_windows, repeats),
        "doc_id bigint, edges array<int>",
    )
    candidate_docs = Lookup(uncovered_windows, ["doc_id"]).join(
        docs, may_be_skewed=False
    )
    candidate_docs, text_bytes = checkpoint_with_total(
        candidate_docs, "octet_length(text)"
    )
    runs = find_first_occurrence_runs(
        candidate_docs,
        text_bytes,
        partial(_window_seeds, repeats),
        _WINDOW_SEED_BITS,
        shuffle_config,
    )
    return checkpoint(
        map_batches(checkpoint(runs), partial(_exact_runs, repeats), _PASSAGES_SCHEMA)
    )


def _with_hidden_sources(
    passages: DataFrame, runs: DataFrame, docs: DataFrame, repeats: PassageConfig
) -> DataFrame:
    for find_pairs in (
        hidden_sources.with_first_holders,
        hidden_sources.with_all_holders,
    ):
        runs_with_spans = _with_spans(runs, passages)
        pairs = find_pairs(*hidden_sources.compute_signatures(runs_with_spans, repeats))
        if pairs.isEmpty():
            break
        # A document absent from the first-occurrence pairs cannot appear in any other pair.
        paired_doc_ids = Lookup(_explode_pair_doc_ids(pairs).distinct(), ["doc_id"])
        runs_with_spans = checkpoint(
            paired_doc_ids.join(runs_with_spans, "semi", may_be_skewed=False)
        )
        runs = runs_with_spans.drop("spans")
        pairs_with_runs = pairs.join(
            runs.toDF("source", "source_runs").hint("merge"), "source"
        )
        pairs_with_runs = pairs_with_runs.join(runs_with_spans.hint("merge"), "doc_id")
        passages = passages.union(
            _align_chains(
                map_batches(
                    pairs_with_runs,
                    partial(_chain_document_pairs, repeats),
                    _CHAINS_SCHEMA,
                ),
                docs,
                repeats,
            )
        )
    return passages


def _explode_pair_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(doc_id, source)) AS doc_id")


def _words(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return hashed `words` for at least the documents in `doc_ids`. Texts are never shuffled to filter them."""

    def hash_batch(batch):
        words = hash_words(batch["text"])
        packed_hashes = to_binaries(
            words.hashes.astype(_WORD_HASH), words.bounds * _WORD_HASH.itemsize
        )
        return {"doc_id": batch["doc_id"], "words": packed_hashes}

    id_lookup = Lookup(doc_ids.toDF("doc_id").distinct(), ["doc_id"])
    return map_texts(
        id_lookup.join(docs, "semi") if id_lookup.is_small else docs,
        hash_batch,
        "doc_id bigint, words binary",
    )


def _spans_by_document(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        F.expr("collect_set(array(start_word, end_word)) AS spans")
    )


def _with_spans(df: DataFrame, passages: DataFrame) -> DataFrame:
    return Lookup(_spans_by_document(passages), ["doc_id"]).join(
        df, "left", may_be_skewed=False
    )


def _short_seeds(
    repeats: PassageConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = hash_words(batch["text"])
    lengths = np.diff(words.bounds)
    # Allow for insertions, which make a source shorter than its copy.
    counts = np.where(
        lengths >= repeats.min_words - repeats.max_edits,
        lengths - repeats.seed_words + 1,
        0,
    )
    hashes = span_hashes(
        words.hashes, concat_ranges(words.bounds[:-1], counts), repeats.seed_words
    )
    return (
        batch["doc_id"].to_numpy().repeat(counts),
        concat_ranges(np.zeros_like(counts), counts),
        hashes,
    )


def _window_seeds(
    repeats: PassageConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = hash_words(batch["text"])
    row_idx = batch["edges"].value_parent_indices().to_numpy()[::2]
    starts, ends = from_lists(batch["edges"])[0].reshape(-1, 2).T
    row_idx = row_idx.repeat(ends - starts)
    positions = concat_ranges(starts, ends - starts)
    return (
        batch["doc_id"].to_numpy()[row_idx],
        positions,
        span_hashes(words.hashes, words.bounds[row_idx] + positions, repeats.min_words),
    )


def _group_matches_by_source(runs: Runs) -> dict[int, list[Match]]:
    matches = defaultdict(list)
    for source, *match in zip(*(field.tolist() for field in runs)):
        matches[source].append(Match(*match))
    return matches


def _chain_first_occurrences(
    repeats: PassageConfig, batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Chain each document's first-occurrence matches by source and yield alignment requests.

    Apart from its own matches, a source can only share seeds that first occur in an earlier document.
    """
    doc_ids = batch["doc_id"].to_numpy()
    min_score = _MIN_CHAIN_SCORE_FACTOR * repeats.seed_words
    runs, row_idx, offsets = Runs.end_to_end(batch["runs"], 3 * repeats.min_words)
    first_doc_ids, (seed_sources, seed_positions, _) = (
        np.full(offsets[-1], doc_ids.max()),
        runs.seeds(),
    )
    first_doc_ids[seed_positions] = seed_sources

    order = np.lexsort([runs.source, row_idx])
    order = order[(runs.source != doc_ids[row_idx])[order]]
    runs, row_idx = runs.where(order), row_idx[order]
    pair_ids = np.cumsum(
        (np.diff(row_idx, prepend=-1) != 0) | (np.diff(runs.source, prepend=0) != 0)
    )
    scores = np.bincount(pair_ids, runs.span + repeats.seed_words)[pair_ids]
    # Only check low-scoring pairs. Higher-scoring ones would nearly always pass on their own seeds.
    borderline_idx = np.flatnonzero(
        (scores >= min_score) & (scores <= 3 * repeats.seed_words)
    )
    sources, positions, _ = runs.where(borderline_idx).seeds()
    is_plausible = _may_be_in_passage(repeats, first_doc_ids, positions, sources)
    is_candidate = np.isin(
        pair_ids,
        pair_ids[borderline_idx].repeat(runs.span[borderline_idx] + 1)[is_plausible],
    )
    is_candidate |= scores > 3 * repeats.seed_words

    columns = (
        column[is_candidate].tolist()
        for column in (doc_ids[row_idx], *runs._replace(x=runs.x - offsets[row_idx]))
    )
    for (doc_id, source), matches in groupby(zip(*columns), itemgetter(0, 1)):
        for chain in _find_chains(
            repeats, [Match(*match[2:]) for match in matches], min_score
        ):
            yield _build_alignment_request(repeats, doc_id, source, chain)


def _chain_document_pairs(
    repeats: PassageConfig, batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield alignment requests for document pairs whose shared seeds are all known.

    Skip an isolated short match if all the words around it are already covered.
    """
    columns = (batch[name].to_pylist() for name in ("doc_id", "source", "spans"))
    padding = 3 * repeats.min_words
    for doc_id, source, spans, *runs in zip(
        *columns, Runs.each(batch["runs"]), Runs.each(batch["source_runs"])
    ):
        matches = hidden_sources.common_matches(*runs)
        is_unmatched, is_uncovered = np.ones(
            (2, runs[0].x[-1] + runs[0].span[-1] + 2 * padding), bool
        )
        for x, _, span in matches:
            is_unmatched[padding + x : padding + x + span + 1] = False
        for start, end in spans or ():
            is_uncovered[padding + start : padding + end] = False
        for chain in _find_chains(repeats, matches, repeats.seed_words):
            x = np.array(
                [
                    padding + match.x + offset
                    for match in chain
                    for offset in (0, match.span)
                ]
            )
            is_isolated = x[-1] - x[0] < repeats.seed_words
            if (
                is_isolated
                and not is_uncovered[
                    x[0] - repeats.min_words : x[-1] + repeats.min_words
                ].any()
            ):
                continue
            if (
                len(chain) >= repeats.min_words
                or _may_be_in_passage(repeats, is_unmatched, x, False).any()
            ):
                yield _build_alignment_request(repeats, doc_id, source, chain)


def _find_chains(
    repeats: PassageConfig, matches: list[Match], min_score: float
) -> Iterator[list[Match]]:
    """Yield the best chains for one document pair.

    Periodic text (one or two words repeated) always matches the same source position, so its chain cannot advance.
    Alignment restarts from such a match every `min_words // 2` words.
    """
    if len(matches) == 1:
        yield from [matches] * (matches[0].span + repeats.seed_words >= min_score)
        return
    by_source_span, anchors, periodic_matches = defaultdict(list), [], []
    for match in matches:
        by_source_span[match.y, match.span].append(match)
    for (_, span), group in by_source_span.items():
        if (
            len(group) > 1
            and span + repeats.seed_words < _MIN_CHAIN_SCORE_FACTOR * repeats.seed_words
        ):
            # Bucket from the end, where the remaining text may be too short to form its own passage.
            buckets = {
                (group[-1].x - match.x) // (repeats.min_words // 2): match
                for match in group
            }
            group = sorted({group[0], *buckets.values()})
            periodic_matches += group
        anchors += group
    chains = list(best_chains(anchors, repeats.seed_words, min_score))
    singletons = {chain[0] for chain in chains if len(chain) == 1}
    yield from chains + [
        [match] for match in periodic_matches if match not in singletons
    ]


def _may_be_in_passage(
    repeats: PassageConfig,
    labels: np.ndarray,
    positions: np.ndarray,
    max_label: np.ndarray | int,
) -> np.ndarray:
    """Check whether each seed in `positions` could be in a passage sharing only seeds with `labels <= max_label`.

    A passage of twice the minimum length has a half that is also a passage, so longer ones need not be checked.
    """
    radius = 2 * repeats.min_words
    is_shared = labels[np.arange(-radius, radius)[:, None] + positions] <= max_label
    windows = repeats.may_share_enough(is_shared, repeats.seed_words)
    return windows[radius + repeats.seed_words - repeats.min_words : radius + 1].any(
        axis=0
    )


def _build_alignment_request(
    repeats: PassageConfig, doc_id: int, source: int, chain: list[Match]
) -> tuple:
    start = max(chain[0].y - repeats.min_words, 0)
    end = chain[-1].y + chain[-1].span + repeats.seed_words + repeats.min_words
    flat_matches = [value for match in chain for value in match]
    return (
        doc_id,
        source,
        start - start % _EXCERPT_GRID,
        end + -end % _EXCERPT_GRID,
        flat_matches,
    )


def _align_batch(repeats: PassageConfig, batch: pa.RecordBatch) -> Iterator[tuple]:
    margin = repeats.min_words + repeats.max_edits + _EXCERPT_GRID
    for doc_id, packed_hashes, chains in zip(
        batch["doc_id"].to_pylist(), batch["words"], batch["chains"]
    ):
        word_hashes = np.frombuffer(packed_hashes.as_buffer(), _WORD_HASH)
        for source, y, flat_matches, excerpt in zip(
            *(field.to_pylist() for field in chains.values.flatten())
        ):
            xs, ys, spans = (flat_matches[field::3] for field in range(3))
            x = max(xs[0] - margin, 0)
            words = word_hashes[
                x : xs[-1] + spans[-1] + repeats.seed_words + margin
            ].tolist()
            source_words = np.frombuffer(excerpt, _WORD_HASH).tolist()
            if _has_min_word_overlap(repeats, words, source_words):
                chain = [
                    Match(match_x - x, match_y - y, span)
                    for match_x, match_y, span in zip(xs, ys, spans)
                ]
                for x_start, x_end, y_start, y_end, edits in align_chain(
                    words, source_words, chain, repeats
                ):
                    yield doc_id, x + x_start, x + x_end, source, y + y_start, y + y_end, edits


def _has_min_word_overlap(
    repeats: PassageConfig, words: list[int], source_words: list[int]
) -> bool:
    """Check whether the texts share enough words. A word missing from the other text is an edit in any alignment."""
    is_common = set(words).intersection(source_words).__contains__
    if (
        min(sum(map(is_common, text)) for text in (words, source_words))
        < repeats.min_words - repeats.max_edits
    ):
        return False
    return repeats.may_share_enough(np.fromiter(map(is_common, words), bool), 1).any()


def _find_uncovered_windows(
    repeats: PassageConfig, batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Find windows of `min_words` words that may be exact duplicates and are not yet fully covered.

    A window qualifies only if all its seeds are shared. Start positions are yielded as range boundaries.
    """
    n_seeds = repeats.min_words - repeats.seed_words + 1
    for doc_id, runs, spans in zip(
        batch["doc_id"].to_pylist(),
        Runs.each(batch["runs"]),
        batch["spans"].to_pylist(),
    ):
        if runs.span.sum() + len(runs.span) < n_seeds:
            continue
        is_seed = np.bincount(concat_ranges(runs.x, runs.span + 1))
        is_uncovered = np.ones(len(is_seed) + repeats.seed_words - 1, bool)
        for start, end in spans or ():
            is_uncovered[start:end] = False
        is_candidate = (window_sums(is_uncovered, repeats.min_words) > 0) & (
            window_sums(is_seed, n_seeds) == n_seeds
        )
        if is_candidate.any():
            yield doc_id, np.flatnonzero(
                np.diff(is_candidate, prepend=False, append=False)
            ).tolist()


def _exact_runs(repeats: PassageConfig, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield full-window matches as passages without alignment, skipping those covered by their two neighbours."""
    for doc_id, runs in zip(batch["doc_id"].to_pylist(), Runs.each(batch["runs"])):
        for source, matches in _group_matches_by_source(
            runs.where(runs.source != doc_id)
        ).items():
            covered_end = -1
            for (x, y, span), next_match in zip(matches, [*matches[1:], None]):
                if next_match is None or next_match.x > covered_end:
                    covered_end = x + span + repeats.min_words
                    yield doc_id, x, covered_end, source, y, y + covered_end - x, 0


def _remove_word_spans(text: str, spans: list[list[int]]) -> str:
    """Remove the words in `spans` along with their trailing whitespace."""
    words = np.array(_WORD.findall(text), object)
    for start, end in spans:
        words[start:end] = ""
    return text[: len(text) - len(text.lstrip())] + "".join(words)
