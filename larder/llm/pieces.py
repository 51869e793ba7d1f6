"""Encode text to token ids, and decode ids to text, with a SentencePiece BPE model."""

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from larder.llm.frames import make_text_udf, valid_utf8_text, with_struct_fields
from larder.llm.last_pieces import NO_PIECE, PieceTables
from larder.llm.words import from_bytes, to_list_array, lengths_to_offsets, to_bytes

SPACE_MARKER = "▁"
CHUNK_BYTES = 3 << 20


class Vocabulary:
    """A BPE model with byte fallback and no normalisation other than marking spaces.

    The sentencepiece library is used only to load the model file. Every task gets a copy of this
    object, whose size depends only on that file.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        piece_ids = {}
        scores = {}
        byte_ids = []
        self.surfaces = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                byte_ids.append(piece_id)
                self.surfaces.append(bytes.fromhex(piece[3:5]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                self.surfaces.append(model.decode([piece_id]).encode())
            else:
                piece_ids[piece], scores[piece] = piece_id, model.get_score(piece_id)
                self.surfaces.append(piece.encode())
        sample_text = " A\tﬁ  Ａ "
        if (
            model.normalize(sample_text).replace(SPACE_MARKER, " ") != f" {sample_text}"
            or len(byte_ids) != 256
        ):
            raise ValueError("the model normalises text or lacks byte fallback")
        if any(" " in piece.lstrip(" ") for piece in piece_ids):
            raise ValueError("the model has pieces that span words")
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self._tables = PieceTables(piece_ids, scores)
        self._byte_ids = np.array(byte_ids)
        self._surfaces = pa.array(self.surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in self.surfaces])
        self._opens_word = np.zeros(len(model), bool)
        self._opens_word[list(piece_ids.values())] = [
            piece[0] == " " for piece in piece_ids
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, plus per-text offsets."""
        data, offsets = to_bytes(texts, before=b" ")
        # Pieces contain only leading spaces, so words can be encoded independently. The space
        # marker also counts as a space; its UTF-8 encoding ends in the byte 0x81.
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != 0x81)
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        first_word_indices = np.searchsorted(word_starts, offsets)
        words = from_bytes(data, word_starts).dictionary_encode()
        empty_text_mask = np.zeros(len(words), bool)
        empty_text_mask[first_word_indices[:-1]] = np.diff(offsets) == 1
        indices = pa.array(words.indices.to_numpy(), mask=empty_text_mask)
        ids, word_offsets = self.encode_words(words.dictionary, indices)
        return ids, word_offsets[first_word_indices]

    def encode_words(
        self, words: pa.Array, indices: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for the words at `indices`. Words include leading spaces."""
        data, offsets = to_bytes(pc.replace_substring(words, SPACE_MARKER, " "))
        is_lead_byte = data >> 6 != 2
        char_offsets = lengths_to_offsets(is_lead_byte)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        ending_piece_ids = self._tables.pieces_ending(
            code_points, char_offsets[offsets]
        )[char_offsets[1:] - 1]
        is_unknown = ending_piece_ids == self._tables.unknown
        token_positions = np.flatnonzero(
            is_unknown | is_lead_byte & (ending_piece_ids != NO_PIECE)
        )
        ids = np.where(
            is_unknown[token_positions],
            self._byte_ids[data[token_positions]],
            ending_piece_ids[token_positions],
        )
        ids_by_word = from_bytes(
            ids.astype(np.int32), 4 * np.searchsorted(token_positions, offsets)
        )
        packed_ids, packed_offsets = to_bytes(ids_by_word.take(indices))
        return packed_ids.view(np.int32), packed_offsets // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence, skipping control ids and replacing each invalid byte with U+FFFD."""
        data, byte_offsets = to_bytes(self._surfaces.take(ids))
        is_control, texts = self._is_control[ids], []
        for start, stop in pairwise(offsets.tolist()):
            while start < stop and is_control[start]:
                start += 1
            boundaries = byte_offsets[
                [start, *(start + np.flatnonzero(is_control[start:stop])), stop]
            ]
            text = "".join(
                _decode_utf8(data[a:b].tobytes()) for a, b in pairwise(boundaries)
            )
            texts.append(
                text[1:] if start < stop and self._opens_word[ids[start]] else text
            )
        return texts


@lru_cache(4)
def read_vocabulary(model_path: str) -> Vocabulary:
    return Vocabulary(sentencepiece.SentencePieceProcessor(model_file=model_path))


def with_piece_ids(
    documents: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each text, adding `ids` (without BOS or EOS tokens) and their count, `n_tokens`.

    If `decode` is true, also add `decoded`, the text decoded from the ids. Null and empty texts
    have no ids. Rows are encoded independently without a shuffle, so duplicate rows are preserved
    and other columns do not affect the result. Existing output columns are overwritten, and empty
    input produces empty output.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = vocabulary.encode(texts)
        decoded_columns = [vocabulary.decode(ids, offsets)] if decode else []
        return [np.diff(offsets), to_list_array(offsets, ids), *decoded_columns]

    schema = "n_tokens long, ids array<int>" + (", decoded string" if decode else "")
    encode_udf = make_text_udf(encode_batch, schema, max_bytes=CHUNK_BYTES)
    return with_struct_fields(documents, encode_udf(valid_utf8_text()))


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` by decoding each row's `ids`. Null arrays and ids produce no text."""

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            vocabulary.decode(ids.flatten().to_numpy(), offsets), pa.string()
        )

    return df.withColumn("decoded", decode_udf(array_compact("ids")))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
