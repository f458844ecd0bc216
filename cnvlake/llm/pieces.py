"""SentencePiece encoding and decoding of a corpus, using the transducers in `transducer`."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cnvlake.llm.arrays import from_binaries, from_lists, to_binaries, to_lists
from cnvlake.llm.corpus import texts
from cnvlake.llm.tasks import split_by_rows, map_batches, map_texts
from cnvlake.llm.transducer import (
    SPACE_MARK,
    TEXT_START,
    Cascade,
    PieceType,
    parse_byte_piece,
    parse_model,
)
from cnvlake.llm.vocabulary import BroadcastTokenizer, WordTokenCache

_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_DECODE_BATCH_ROWS = 500


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each full text with a SentencePiece model, returning `doc_id` and token `ids` for every input row.

    No BOS or EOS token is added. Null and empty texts produce no tokens. Rows with null ids and duplicate rows
    are preserved. No shuffle is required. See `transducer.parse_model` for unsupported model types.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    codec = _shared_codec(docs.sparkSession, model_path)

    def encode(batch):
        return {"doc_id": batch["doc_id"], "ids": codec.get().encode(batch["text"])}

    return map_texts(texts(docs), encode, "doc_id bigint, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode token `ids`, returning `doc_id` and `text` for every input row.

    Control tokens produce no output. Null and out-of-vocabulary token ids decode as the unknown piece, and
    each invalid UTF-8 byte becomes U+FFFD. A null or empty list decodes to an empty string.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    codec = _shared_codec(encoded.sparkSession, model_path)

    def decode(batch):
        return {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}

    ids_expr = "transform(ids, id -> coalesce(try_cast(id AS int), -1)) AS ids"
    rows = encoded.selectExpr("bigint(doc_id) AS doc_id", ids_expr)
    return map_batches(
        rows, decode, "doc_id bigint, text string", split_by_rows(_DECODE_BATCH_ROWS)
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one pass, returning the `encode_pieces` columns plus `is_lossless` and `decoded`.

    `decoded` is null unless the round trip is lossy, which happens if the text contains the model's
    whitespace marker or the model collapses its spaces.
    """
    codec = _shared_codec(docs.sparkSession, model_path)

    def encode_and_decode(batch):
        ids = codec.get().encode(batch["text"])
        decoded = codec.get().decode(ids)
        is_lossless = pc.equal(decoded, batch["text"])
        lossy_texts = pc.if_else(is_lossless, None, decoded)
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "is_lossless": is_lossless,
            "decoded": lossy_texts,
        }

    return map_texts(
        texts(docs),
        encode_and_decode,
        "doc_id bigint, ids array<int>, is_lossless boolean, decoded string",
    )


class PieceCodec:
    """Encodes and decodes Arrow columns with a compiled SentencePiece model."""

    def __init__(self, content: bytes):
        model = parse_model(content)
        cascade = Cascade(model)
        self._can_cut = cascade.cut_table().ravel()
        self._memo = WordTokenCache(cascade.shortest_paths)

        self._unknown_id = model.trainer_spec.unk_id
        surfaces = [
            _piece_to_bytes(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        self._writes = np.array(list(map(bool, surfaces)))
        # The decoder has two states. In the initial state, it strips the leading space added by the normaliser.
        has_prefix = (
            model.normalizer_spec.add_dummy_prefix
            or model.normalizer_spec.remove_extra_whitespaces
        )
        initial_surfaces = [
            (
                surface[1:]
                if has_prefix and piece.piece.startswith(SPACE_MARK)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._outputs = pa.array(surfaces + initial_surfaces, pa.binary())

    def encode(self, column: pa.Array) -> pa.ListArray:
        content, bounds = from_binaries(
            pc.binary_join_element_wise(TEXT_START, column.cast(pa.binary()), b"")
        )
        is_split_point = np.zeros(len(content) + 1, bool)
        is_split_point[1:-1] = self._can_cut[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        return to_lists(
            *self._memo.encode(
                to_binaries(content, split_points), split_points.searchsorted(bounds)
            )
        )

    def decode(self, column: pa.ListArray) -> pa.StringArray:
        ids, bounds = from_lists(column)
        arcs = np.where((ids >= 0) & (ids < len(self._writes)), ids, self._unknown_id)
        nonempty_idx = np.append(np.flatnonzero(self._writes[arcs]), len(arcs))
        first_nonempty_idx = nonempty_idx[nonempty_idx.searchsorted(bounds[:-1])]
        arcs[first_nonempty_idx[first_nonempty_idx < bounds[1:]]] += len(self._writes)
        decoded_bytes = pc.binary_join(to_lists(self._outputs.take(arcs), bounds), b"")
        return pa.array(map(_decode_utf8, decoded_bytes.to_pylist()), pa.string())


def _shared_codec(
    spark: SparkSession, model_path: str
) -> BroadcastTokenizer[PieceCodec]:
    codec = BroadcastTokenizer(spark, model_path, PieceCodec)
    parse_model(Path(model_path).read_bytes())
    return codec


def _piece_to_bytes(piece, unk_surface: str) -> bytes:
    if piece.type == PieceType.BYTE:
        return bytes([parse_byte_piece(piece.piece)])
    special_surfaces = {PieceType.CONTROL: "", PieceType.UNKNOWN: unk_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARK, " ")
    ).encode()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )
