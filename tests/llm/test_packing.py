"""Test sequence packing against whole-text tokenization and brute-force subset search."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cnvlake.llm import queries
from cnvlake.llm.packing import (
    TextEncoder,
    assign_sequences,
    build_sequences,
    solve_bounded_subset_sum,
    pack_documents,
    plan_patterns,
    token_pieces,
)
from cnvlake.llm.vocabulary import get_tokenizer_path
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, make_doc, read_texts


def split_into_pieces(rows, vocabulary, capacity):
    """Tokenize each document and yield (doc_id, start, ids, doc_tokens) for each of its pieces."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    for doc_id, text, *_ in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        yield from (
            (doc_id, start, ids[start : start + capacity], len(ids))
            for start in range(0, len(ids), capacity)
        )


def check_sequence_lengths(packed_df, capacity):
    """Assert that sequences are numbered and filled without gaps or overflow, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_packs_entire_dataset_with_little_padding(spark, data_dir):
    packed_df = queries.sequence_packing(spark, data_dir)
    pieces = split_into_pieces(
        read_texts(data_dir).items(), queries.PACKING_VOCABULARY, 4096
    )
    assert row_multiset(
        packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == Counter(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), total)
        for doc_id, start, ids, total in pieces
    )
    assert np.mean(check_sequence_lengths(packed_df, 4096)) > 0.99 * 4096


@pytest.mark.parametrize(
    "vocabulary", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"]
)
def test_edge_case_docs_round_trip_through_sequences(spark, vocabulary):
    packed_df = assign_sequences(
        token_pieces(
            make_corpus(spark, EDGE_CASE_DOCS), get_tokenizer_path(vocabulary), 2, 500
        ),
        500,
    )
    actual = Counter()
    for _, n_tokens, doc_ids, offsets, token_bytes in build_sequences(
        packed_df, 7, 500
    ).collect():
        *pieces, padding = np.split(
            np.frombuffer(token_bytes, "<u4"), [*offsets[1:], n_tokens]
        )
        assert padding.tolist() == [7] * (
            0 if n_tokens.bit_count() == 1 else 500 - n_tokens
        )
        actual.update(zip(doc_ids, map(tuple, pieces)))
    assert actual == Counter(
        (doc_id, ids)
        for doc_id, _, ids, _ in split_into_pieces(EDGE_CASE_DOCS, vocabulary, 500)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], {}), ([make_doc(1, "a b c")], {(4, 16): 1})],
    ids=["empty", "four"],
)
def test_power_of_two_length_is_not_padded(spark, rows, expected):
    packed_df = assign_sequences(
        token_pieces(
            make_corpus(spark, rows), get_tokenizer_path(queries.PACKING_VOCABULARY), 2
        )
    )
    assert (
        row_multiset(
            build_sequences(packed_df, 0).selectExpr("n_tokens", "length(ids)")
        )
        == expected
    )


def test_splits_docs_just_over_half_capacity_to_fill_sequences(spark, no_broadcasts):
    def make_random_letters(seed, count):
        return " ".join(random.Random(seed).choices("abcdefgh", k=count))

    rows = [make_doc(i, make_random_letters(i, 2100 + i)) for i in range(30)]
    rows += [
        make_doc(30, make_random_letters(30, 6500)),
        *[make_doc(None, make_random_letters(31, 2500))] * 3,
        make_doc(32, None),
    ]
    ids_by_doc = {
        doc_id: ids
        for doc_id, _, ids, _ in split_into_pieces(
            rows, queries.PACKING_VOCABULARY, 10_000
        )
    }
    packed_df = queries.packing_layout(make_corpus(spark, rows))
    coverage = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in packed_df.collect():
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        assert length > 0 and doc_tokens == len(ids_by_doc[doc_id])
        coverage.update((doc_id, position) for position in range(start, start + length))
    assert coverage == Counter(
        (doc_id, position)
        for doc_id, *_ in rows
        for position in range(len(ids_by_doc[doc_id]))
    )
    assert set(check_sequence_lengths(packed_df, 4096)[:-1]) == {4096}


def test_split_doc_continues_in_next_sequence(spark):
    rows = [make_doc(1, "a b c d e")] * 5
    packed_df = pack_documents(
        make_corpus(spark, rows), get_tokenizer_path(queries.PACKING_VOCABULARY), 2, 10
    )
    stream = b"".join(
        row.ids
        for row in build_sequences(packed_df, 0, 10).orderBy("sequence_id").collect()
    )
    assert (
        tuple(np.frombuffer(stream, "<u4"))
        == next(split_into_pieces(rows, queries.PACKING_VOCABULARY, 10))[2] * 5
    )


def test_skewed_piece_length_is_numbered_across_shards(spark, small_tasks):
    pieces_df = spark.range(9000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 30, id % 97 + 1) AS length", "1 AS offset"
    )
    lengths = check_sequence_lengths(assign_sequences(pieces_df, 100), 100)
    assert (
        sum(lengths) == pieces_df.groupBy().sum("length").first()[0]
        and np.mean(lengths) > 97
    )
    with pytest.raises(ValueError, match="no length from 1 to 50"):
        assign_sequences(pieces_df, 50)


def test_bounded_subset_sum_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        length_counts = {
            length: rng.randrange(5) for length in sorted(rng.sample(range(1, 40), 4))
        }
        capacity = rng.randrange(100)
        totals = (
            np.dot(counts, list(length_counts))
            for counts in product(
                *(range(count + 1) for count in length_counts.values())
            )
        )
        selected = solve_bounded_subset_sum(
            list(length_counts), length_counts, capacity
        )
        assert all(count <= length_counts[length] for length, count in selected.items())
        assert sum(length * count for length, count in selected.items()) == max(
            n for n in totals if n <= capacity
        )


def test_plan_beats_first_fit_and_does_not_grow_with_corpus_size():
    assert list(plan_patterns({4: 10**12, 3: 2 * 10**12}, 10)) == [
        ({3: 2, 4: 1}, 10**12)
    ]


def test_per_word_encoding_matches_whole_text_encoding():
    path = get_tokenizer_path(queries.PACKING_VOCABULARY)
    rng = random.Random(0)
    fragments = [*" \n\t\x1c\x85\xa0́̈́क़가ÅİΣße'.1🧬", "'s", "<|endoftext|>", "The"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    ids, bounds = TextEncoder(Path(path).read_bytes()).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == [
        encoding.ids for encoding in expected
    ]
