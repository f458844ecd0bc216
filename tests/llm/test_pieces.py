"""Test the transducer against the SentencePiece library."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cnvlake.llm import queries, transducer
from cnvlake.llm.pieces import PieceCodec, decode_pieces, encode_pieces, round_trip
from cnvlake.llm.transducer import PieceType
from cnvlake.llm.vocabulary import WordTokenCache, get_tokenizer_path
from tests.builders import row_multiset, make_df, explain_plan
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, make_doc, read_texts

FRAGMENTS = [" ", "  ", " " * 19, "\n", "\t", "▁", "the", "ing", "aaa", "é"]
FRAGMENTS += ["́", "要", "🧬", "\x00", "<s>", "<0x41>", "--", "1"]


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def make_random_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]


def test_dataset_token_ids_match_sentencepiece_without_shuffle(
    spark, data_dir, library
):
    result_df = queries.sentencepiece_round_trip(spark, data_dir)
    texts = read_texts(data_dir)
    assert row_multiset(result_df, "doc_id", "ids", "is_lossless") == Counter(
        (doc_id, tuple(library.encode(text)), True) for doc_id, text in texts.items()
    )
    assert "Exchange" not in explain_plan(result_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_encodes_and_decodes_every_row(spark, model_path, library, rows):
    encoded_df = encode_pieces(make_corpus(spark, rows), model_path)
    assert row_multiset(encoded_df) == Counter(
        (doc_id, tuple(library.encode(text or ""))) for doc_id, text, *_ in rows
    )
    assert row_multiset(decode_pieces(encoded_df, model_path)) == Counter(
        (doc_id, text or "") for doc_id, text, *_ in rows
    )


def test_lossy_round_trip_reports_decoded_text(spark, model_path):
    assert row_multiset(
        round_trip(make_corpus(spark, [make_doc(1, "a▁b")]), model_path),
        "is_lossless",
        "decoded",
    ) == {(False, "a b"): 1}


def test_decodes_special_and_invalid_token_ids(spark, model_path, library):
    id_lists = [
        [1, 272, 2, 272],
        [0, 272],
        [3 + 0xF0, 3 + 0x9F, 272],
        [3 + 0x20, 272],
        [2],
        [],
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 32_000])]
    expected = [
        *enumerate(map(library.decode, id_lists)),
        (-1, ""),
        (-2, library.decode([0, 0])),
    ]
    assert row_multiset(
        decode_pieces(make_df(spark, "doc_id long, ids array<long>", rows), model_path)
    ) == Counter(expected)


@pytest.mark.parametrize("variant", ["as given", "unigram", "squeezing", "no prefix"])
def test_edge_case_texts_match_sentencepiece_for_each_model_variant(
    model_path, variant
):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = variant == "squeezing"
    model.normalizer_spec.add_dummy_prefix = variant != "no prefix"
    if variant == "unigram":
        # Use synthetic log-probabilities that sum without floating-point rounding error.
        model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(1)
        for piece in (
            piece for piece in model.pieces if piece.type == PieceType.NORMAL
        ):
            piece.score = -rng.randrange(1024, 12_288) / 1024
    model_bytes = model.SerializeToString()
    processor = SentencePieceProcessor(model_proto=model_bytes)
    codec = PieceCodec(model_bytes)
    texts = make_random_texts(
        [
            fragment
            for fragment in FRAGMENTS
            if fragment != "▁" or variant != "squeezing"
        ]
    )
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == list(map(processor.decode, ids.to_pylist()))


def test_concatenated_pieces_match_sentencepiece_with_small_grammar_cache(
    model_path, library, monkeypatch
):
    monkeypatch.setattr(transducer, "_GRAMMAR_SLOTS", 7)
    piece_texts = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(library.vocab_size())
    ]
    texts = make_random_texts(piece_texts) + [
        char * length for char in " -=a0" for length in range(70)
    ]
    assert PieceCodec(Path(model_path).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_rejects_model_without_byte_fallback(model_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceCodec(model.SerializeToString())


def test_full_token_cache_does_not_change_results():
    cache = WordTokenCache(
        lambda words: list(map(list, words.to_pylist())), capacity=64
    )
    for text in make_random_texts(FRAGMENTS)[:200]:
        words = text.encode().split(b" ")
        ids, bounds = cache.encode(
            pa.array(words, pa.binary()), np.array([0, len(words)])
        )
        assert bytes(ids.tolist()) == b"".join(words) and bounds.tolist() == [
            0,
            len(ids),
        ]
