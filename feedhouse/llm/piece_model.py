"""Batch encoding and decoding with a SentencePiece byte-pair encoding (BPE) model."""

import codecs
import heapq
import os
from array import array
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedhouse.llm import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker. It is also treated as a space in input text.
_SPACE_MARK = "▁"
_PIECE = ModelProto.SentencePiece
# Per-worker token ID cache limits: maximum entries and maximum pre-token length in characters.
_REMEMBERED, _REMEMBERED_LENGTH = 300_000, 32

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class TokenizerMismatchError(RuntimeError):
    """Raised when the tokenizer's output differs from the sentencepiece library's."""


def read_model(path: str | None = None) -> bytes:
    """Read and validate a model file, defaulting to :data:`DEFAULT_MODEL` in TOKENIZER_DIR."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    load_model(content)
    return content


@lru_cache(maxsize=1)
def load_model(content: bytes) -> "PieceModel":
    """Deserialize a model, caching it per process."""
    return PieceModel(content)


class PieceModel:
    """Tokenizer for BPE models with byte fallback and no text normalization."""

    def __init__(self, content: bytes) -> None:
        model = ModelProto.FromString(content)
        _validate_model(model)
        self.library = SentencePieceProcessor(model_proto=content, num_threads=1)
        self._prefix = " " * model.normalizer_spec.add_dummy_prefix
        model.normalizer_spec.add_dummy_prefix = False
        self._unprefixed = SentencePieceProcessor(model_proto=model.SerializeToString())

        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        self._byte_ids = [
            self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._remembered: dict[str, bytes] = {}
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        surfaces = [b""] * len(model.pieces)
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == _PIECE.NORMAL:
                symbol = piece.piece.replace(_SPACE_MARK, " ")
                self._ids[symbol], self._costs[symbol] = piece_id, -piece.score
                surfaces[piece_id] = encoded = symbol.encode()
                self._joins[list(encoded[:-1]), list(encoded[1:])] = True

        # The second half of the table holds each piece's surface form at the start of a text.
        leading_surfaces = [
            surface.removeprefix(self._prefix.encode()) for surface in surfaces
        ]
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        special_surfaces[self.library.unk_id()] = (
            model.trainer_spec.unk_surface.encode()
        )
        for piece_id, surface in special_surfaces.items():
            surfaces[piece_id] = leading_surfaces[piece_id] = surface
        self._surfaces = pa.array(surfaces + leading_surfaces)
        self._is_visible = np.array(list(map(bool, surfaces)))

    def pre_tokens(self, texts: pa.Array) -> arrays.TokenBatch:
        """Split texts between characters never adjacent in any piece, preserving all merges."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ").cast(pa.string())
        data, offsets = arrays.texts_to_bytes(
            pc.binary_join_element_wise(prefixes, unescaped, "")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = arrays.bytes_to_texts(data, boundaries)
        return arrays.TokenBatch.of(
            arrays.to_list_array(pre_tokens, boundaries.searchsorted(offsets))
        )

    def library_ids(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token with the sentencepiece library."""
        return self._unprefixed.encode(pre_tokens, num_threads=1) if pre_tokens else []

    def merge(self, pre_token: str) -> list[int]:
        """Apply BPE merges, highest score first and leftmost on ties, and return the token IDs."""
        costs, size = self._costs, len(pre_token)
        # Symbols are indexed by start offset. An end of 0 marks one merged into its left neighbour.
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        pairs = enumerate(map(str.__add__, pre_token, pre_token[1:]))
        heap = [(costs[pair], i, i + 1, i + 2) for i, pair in pairs if pair in costs]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (pair := pre_token[previous[start] : end]) in costs:
                heapq.heappush(heap, (costs[pair], previous[start], start, end))
            if end < size and (pair := pre_token[start : ends[end]]) in costs:
                heapq.heappush(heap, (costs[pair], start, end, ends[end]))

        ids, start = [], 0
        while start < size:
            symbol, start = pre_token[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs.

        Uncached pre-tokens and the shortest non-empty text are verified against the library.
        """
        tokens = self.pre_tokens(texts)
        packed = self._packed_ids(
            tokens.distinct.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = arrays.texts_to_bytes(
            pa.array(packed, pa.binary()).take(tokens.codes)
        )
        ids = arrays.to_list_array(data.view(np.int32), offsets[tokens.offsets] // 4)
        check_idx = _shortest_nonempty_index(tokens.sizes)
        _check_matches_library(
            ids[check_idx].as_py(), self.library.encode(texts[check_idx].as_py())
        )
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, treating null lists as empty.

        The shortest non-empty list is verified against the library.
        """
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().to_numpy().copy()
        offsets = arrays.sizes_to_offsets(sizes)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            raise ValueError("Some ids are not in the vocabulary")
        is_visible = self._is_visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[visible_indices.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._is_visible)

        # A multi-byte character cannot span a control piece, such as EOS.
        data, byte_offsets = arrays.texts_to_bytes(self._surfaces.take(ids))
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        segments = np.split(data, byte_offsets[boundaries[1:-1]])
        parts = [
            segment.tobytes().decode(errors="replace_each_byte") for segment in segments
        ]
        texts = pc.binary_join(
            arrays.to_list_array(pa.array(parts), boundaries.searchsorted(offsets)), ""
        )
        check_idx = _shortest_nonempty_index(sizes)
        if sizes[check_idx]:
            _check_matches_library(
                texts[check_idx].as_py(),
                self.library.decode(id_lists[check_idx].as_py()),
            )
        return texts

    def _packed_ids(self, pre_tokens: list[str]) -> list[bytes]:
        packed = list(map(self._remembered.get, pre_tokens))
        misses = {pre_tokens[i]: i for i, ids in enumerate(packed) if ids is None}
        for (pre_token, i), expected in zip(
            misses.items(), self.library_ids(list(misses))
        ):
            ids = self.merge(pre_token)
            _check_matches_library(ids, expected)
            packed[i] = array("i", ids).tobytes()
            if len(pre_token) <= _REMEMBERED_LENGTH:
                self._remembered[pre_token] = packed[i]
        if len(self._remembered) > _REMEMBERED:
            # Evict the newest entries, since frequent pre-tokens tend to be cached first.
            for pre_token in list(islice(self._remembered, _REMEMBERED * 3 // 4, None)):
                del self._remembered[pre_token]
        return packed


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = {piece.type for piece in model.pieces}
    requirements = {
        "be of the BPE type": trainer.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "mark spaces before words": normalizer.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "keep texts unchanged": not normalizer.precompiled_charsmap
        and not normalizer.remove_extra_whitespaces,
        "have no user-defined or unused pieces": not types
        & {_PIECE.USER_DEFINED, _PIECE.UNUSED},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must {' and '.join(unmet)}")


def _shortest_nonempty_index(sizes: np.ndarray) -> int:
    return int(np.argmin(np.where(sizes > 0, sizes, np.inf)))


def _check_matches_library(actual: list[int] | str, expected: list[int] | str) -> None:
    if actual != expected:
        raise TokenizerMismatchError(
            f"Got {actual[:80]!r}, but the library gives {expected[:80]!r}"
        )
