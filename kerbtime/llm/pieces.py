"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Text is split into pre-tokens at boundaries that no piece spans. Each distinct pre-token starts as
single characters, and a priority queue of adjacent pairs, ordered by the score of the merged piece,
determines the next merge. Every Arrow batch is validated against the sentencepiece library: all
merges, plus a sample of full texts end to end. Any mismatch fails the job.
"""

import itertools
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from kerbtime.llm.arrays import to_list_array
from kerbtime.llm.texts import WordCache, map_texts

MODEL_NAME = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

_LETTER = "[A-Za-zÀ-ɏ]"
_SIGNS = re.escape(string.punctuation)
_PRE_TOKEN = re.compile(rf" *+(?:{_LETTER}++(?![^ \n{_SIGNS}])|[^ \n]+)| +|\n")
# Matches the two characters around any position where _PRE_TOKEN can split.
_SPLIT_BOUNDARY = re.compile(rf"[^ ] |.\n|\n.|{_LETTER}[{_SIGNS}]", re.DOTALL)
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def read_model(path: str | None = None) -> bytes:
    """Read the model file at `path`, defaulting to `MODEL_NAME` in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_NAME)).read_bytes()


def pre_tokens(text: str) -> list[str]:
    """Prepend a space, then split into words with leading spaces, punctuation and newlines."""
    return _PRE_TOKEN.findall(" " + text.replace(SPACE_MARKER, " ")) if text else []


class Vocabulary:
    """The `ids` and `scores` of a model's normal pieces, with space markers replaced by spaces."""

    def __init__(self, model: bytes):
        self.proto = proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.ids = {
            entry.piece.replace(SPACE_MARKER, " "): piece_id
            for piece_id, entry in enumerate(proto.pieces)
            if entry.type == entry.NORMAL
        }
        self.scores = {
            piece: proto.pieces[piece_id].score for piece, piece_id in self.ids.items()
        }
        self.merge_type = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        normalizer = proto.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            raise ValueError("Models that normalise their input are not supported.")
        if not (normalizer.add_dummy_prefix and proto.trainer_spec.byte_fallback):
            raise ValueError("The model must have a dummy prefix and byte fallback.")
        if any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in proto.pieces
        ):
            raise ValueError("User-defined and unused pieces are not supported.")
        if any(map(_SPLIT_BOUNDARY.search, self.ids)):
            raise ValueError("Pieces that span pre-tokens are not supported.")


def apply_bpe_merges(text: str, costs: dict[str, float]) -> list[str]:
    """Merge the lowest-cost adjacent pair, leftmost on ties, until no pair forms a piece.

    A symbol is the span from `start` to `ends[start]`. The heap uses lazy deletion: an entry whose
    symbols have changed since it was pushed is skipped when popped.
    """
    size, get_cost = len(text), costs.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (cost, start, start + 2)
        for start in range(size - 1)
        if (cost := get_cost(text[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
            heappush(heap, (cost, prev_starts[start], end))
        if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
            heappush(heap, (cost, start, ends[end]))
    return [text[start:end] for start in range(size) if (end := ends[start])]


def _check_matches_library(output_name: str, actual: list, expected: list) -> None:
    if actual != expected:
        raise RuntimeError(
            f"The sentencepiece library gives other {output_name} for this model."
        )


class Encoder:
    """Encodes batches of texts, sharing a bounded pre-token cache across batches."""

    def __init__(self, model: bytes, check_every: int):
        vocabulary = Vocabulary(model)
        if not vocabulary.merge_type:
            raise ValueError("The model is not of the merge type.")
        self.check_every = check_every
        self.ids = vocabulary.ids
        self.costs = {piece: -score for piece, score in vocabulary.scores.items()}
        self.library = SentencePieceProcessor(model_proto=model)
        self.byte_ids = [
            self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        vocabulary.proto.normalizer_spec.add_dummy_prefix = False
        self.unprefixed = SentencePieceProcessor(
            model_proto=vocabulary.proto.SerializeToString()
        )
        self.cache = WordCache()

    def _encode_pre_token(self, pre_token: str) -> list[int]:
        ids = []
        for symbol in apply_bpe_merges(pre_token, self.costs):
            if (piece_id := self.ids.get(symbol)) is not None:
                ids.append(piece_id)
            else:
                ids.extend(self.byte_ids[byte] for byte in symbol.encode())
        return ids

    def _packed_ids(self, uncached: list[str]) -> list[bytes]:
        encoded = list(map(self._encode_pre_token, uncached))
        _check_matches_library(
            "merges", encoded, self.unprefixed.encode(uncached, num_threads=1)
        )
        return [array("i", ids).tobytes() for ids in encoded]

    def __call__(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        tokenized = list(map(pre_tokens, strings))
        packed = self.cache.covering(
            set(itertools.chain.from_iterable(tokenized)), self._packed_ids
        )
        rows = [
            np.frombuffer(b"".join(map(packed.__getitem__, tokens)), np.int32)
            for tokens in tokenized
        ]
        _check_matches_library(
            "ids",
            [ids.tolist() for ids in rows[:: self.check_every]],
            self.library.encode(strings[:: self.check_every], num_threads=1),
        )
        return to_list_array(np.concatenate(rows), list(map(len, rows)))


class Decoder:
    """Decodes batches of id lists."""

    def __init__(self, model: bytes, check_every: int):
        proto = Vocabulary(model).proto
        self.check_every = check_every
        self.library = SentencePieceProcessor(model_proto=model)
        self.control = np.array([entry.type == entry.CONTROL for entry in proto.pieces])
        self.spaced = np.array(
            [entry.piece.startswith(SPACE_MARKER) for entry in proto.pieces]
        )
        self.surfaces = np.full(len(proto.pieces), b"", object)
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == entry.NORMAL:
                self.surfaces[piece_id] = entry.piece.replace(
                    SPACE_MARKER, " "
                ).encode()
            elif entry.type == entry.BYTE:
                self.surfaces[piece_id] = bytes([int(entry.piece.strip("<>"), 16)])
            elif entry.type == entry.UNKNOWN:
                self.surfaces[piece_id] = proto.trainer_spec.unk_surface.encode()

    def _decode(self, ids: np.ndarray) -> str:
        is_control = self.control[ids]
        text = "".join(
            b"".join(self.surfaces[segment].tolist()).decode(errors="surrogateescape")
            for segment in np.split(ids, np.flatnonzero(is_control))
        )
        has_prefix = self.spaced[ids[~is_control][:1]].any()
        return _UNDECODED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", text[1:] if has_prefix else text
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.library.unk_id()
        )
        rows = np.split(
            ids, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )[:-1]
        texts = list(map(self._decode, rows))
        expected = [
            self.library.decode(row.tolist()) for row in rows[:: self.check_every]
        ]
        _check_matches_library("texts", texts[:: self.check_every], expected)
        return pa.array(texts, pa.string())


def encode_pieces(
    text: Column | str, model_path: str | None = None, check_every: int = 16
) -> Column:
    """Encode each text as piece ids, without truncation or BOS/EOS ids.

    Null or empty text yields an empty array. Pairs with equal scores merge left to right. In each
    batch, all merges and one in `check_every` texts are validated against sentencepiece.
    """
    model = read_model(model_path)
    return map_texts(text, lambda: Encoder(model, check_every), "array<int>")


def decode_pieces(
    ids: Column | str, model_path: str | None = None, check_every: int = 16
) -> Column:
    """Decode each list of piece ids to text. A null or empty list yields an empty string.

    Control ids produce no output, null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes become U+FFFD. One in `check_every` lists is validated against
    sentencepiece.
    """
    model = read_model(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model, check_every), batches)

    return arrow_udf(decode, "string")(ids)


def round_trip(
    text: Column | str, model_path: str | None = None, check_every: int = 16
) -> Column:
    """Return a struct of the `encode_pieces` `ids` and their `decoded` text, in a single pass."""
    model = read_model(model_path)

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encode = Encoder(model, check_every)
        decode = Decoder(model, check_every)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return encode_and_decode

    return map_texts(text, make_batch_fn, "ids array<int>, decoded string")
