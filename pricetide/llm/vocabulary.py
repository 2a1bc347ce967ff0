"""A SentencePiece BPE model wrapper for piece lookup, piece compatibility checks and word-level encoding."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pricetide.llm.arrays import sizes_to_offsets, spread
from pricetide.llm.text import Sequences, as_binary, strings, to_utf8_bytes

SPACE_MARK = "▁"
# No piece contains this character, so the text after it cannot merge with the model's leading space or other words.
_SENTINEL_CHAR = "\n"
_WORDS_PER_CALL = 48
_MAX_CACHE_SIZE = 100_000


def normalised(text: str | None) -> str:
    """Normalise text as the model does: prepend a space and replace ``SPACE_MARK`` with spaces."""
    return " " + text.replace(SPACE_MARK, " ") if text else ""


class Vocabulary:
    """A BPE vocabulary. The model must merge by rank, use byte fallback, leave text unnormalised and never merge words."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces, surfaces = set(), []
        for token_id, piece in enumerate(
            self._model.id_to_piece(list(range(len(self._model))))
        ):
            if self._model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif self._model.is_control(token_id) or self._model.is_unknown(token_id):
                surfaces.append(self._model.decode([token_id]).encode())
            else:
                self._pieces.add(piece.replace(SPACE_MARK, " "))
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        self.longest = max(map(len, self._pieces))
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._sizes = to_utf8_bytes(self._surfaces).sizes
        self._followers = {}

    def __reduce__(self):
        return Vocabulary, (self._model.serialized_model_proto(),)

    def require_supported(self) -> None:
        probe = "  ﬁ \U0010fffd\t "
        if not (
            self._model.decode(self._model.encode(probe)) == probe
            and self._model.normalize("a") == SPACE_MARK + "a"
            and all(
                score.is_integer()
                for score in self._model.get_score(list(range(len(self._model))))
            )
            and not any(
                _SENTINEL_CHAR in piece or " " in piece.lstrip(" ")
                for piece in self._pieces
            )
        ):
            raise ValueError(
                "Expected a byte-pair model with byte fallback, a leading space and no normalisation"
            )

    def _encode(self, text: str) -> list[int]:
        return self._model.encode(_SENTINEL_CHAR + text)[2:]

    def encode_words(self, texts: list[str]) -> Sequences:
        """Encode normalised texts that start and end on piece boundaries. Each distinct word is encoded once."""
        data, bounds = to_utf8_bytes(pa.array(texts, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = as_binary(data, word_bounds).dictionary_encode()

        # Encode distinct words in small batches, then use their byte lengths to split the token ids by word.
        prefixed = to_utf8_bytes(
            pc.binary_replace_slice(words.dictionary, 0, 0, _SENTINEL_CHAR)
        )
        batches = as_binary(
            prefixed.symbols,
            np.r_[prefixed.bounds[:-1:_WORDS_PER_CALL], prefixed.bounds[-1]],
        )
        token_ids = np.fromiter(
            chain.from_iterable(
                self._model.encode(batch)[1:] for batch in strings(batches)
            ),
            np.int32,
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._sizes[token_ids]), prefixed.bounds
        )
        word_indices = words.indices.to_numpy()
        starts = offsets[word_indices] + 1
        stops = offsets[word_indices + 1]
        return Sequences(
            token_ids[spread(starts, stops)],
            sizes_to_offsets(stops - starts)[np.searchsorted(word_bounds, bounds)],
        )

    def decode(self, ids: Sequences) -> list[str]:
        """Decode each row of token ids to text. Out-of-vocabulary ids decode as the unknown piece."""
        is_known = (ids.symbols >= 0) & (ids.symbols < len(self._surfaces))
        surfaces = to_utf8_bytes(
            self._surfaces.take(np.where(is_known, ids.symbols, self._model.unk_id()))
        )
        texts = as_binary(surfaces.symbols, surfaces.bounds[ids.bounds]).to_pylist()
        return [text.decode(errors="replace").removeprefix(" ") for text in texts]

    def piece_lengths(self, lookahead: str) -> list[int]:
        """Return the lengths of the pieces that are prefixes of ``lookahead``.

        A single character always qualifies because of byte fallback.
        """
        return [
            length
            for length in range(1, len(lookahead) + 1)
            if length == 1 or lookahead[:length] in self._pieces
        ]

    def follower_lengths(self, piece: str, lookahead: str) -> list[int]:
        """Return the ``piece_lengths`` of the pieces that can follow ``piece``.

        Two pieces are compatible if their concatenation encodes to the same two pieces.
        """
        if (piece, lookahead) not in self._followers:
            if len(self._followers) > _MAX_CACHE_SIZE:
                self._followers.clear()
            piece_ids = self._encode(piece)
            self._followers[piece, lookahead] = [
                length
                for length in self.piece_lengths(lookahead)
                if self._encode(piece + lookahead[:length])
                == piece_ids + self._encode(lookahead[:length])
            ]
        return self._followers[piece, lookahead]
