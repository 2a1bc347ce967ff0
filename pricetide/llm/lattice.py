"""Byte-pair encoding as a best-path search, so that chunks of one text can be encoded in parallel.

A token sequence is a text's encoding if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). Scoring each such transition -1 and all others minus infinity makes
the encoding the best path. At a chunk boundary, only a path's *state* matters: the token containing the
character before the boundary. Each chunk is thus a matrix of best scores from entry states to exit states,
and adjacent chunks combine by the max-plus product, which is associative.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pricetide.llm.vocabulary import Vocabulary

Piece = tuple[int, int]

_WHOLE_WORDS = re.compile(r"(?<=[^ ]) .*[^ ](?= )", re.DOTALL)


class Chunk(NamedTuple):
    """The slice ``context[start:stop]``, with up to one maximum token length of context on each side."""

    context: str
    start: int
    stop: int

    def transfer_matrix(self, vocabulary: Vocabulary) -> np.ndarray:
        entry_tokens = self._states(vocabulary, self.start)
        scores, _ = self._best_paths(vocabulary, entry_tokens)
        unreachable = np.full(len(entry_tokens), -np.inf)
        return np.column_stack(
            [
                scores.get(state, unreachable)
                for state in self._states(vocabulary, self.stop)
            ]
        )

    def backtrace(
        self, vocabulary: Vocabulary, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the ids of the tokens that start in this chunk, along the best path between the given states."""
        entry_token = self._states(vocabulary, self.start)[entry_state]
        _, backpointers = self._best_paths(vocabulary, [entry_token])
        token = self._states(vocabulary, self.stop)[exit_state]
        path = []
        while token != entry_token:
            path.append(self.context[slice(*token)])
            token = backpointers[token]
        return vocabulary.encode_words(path[::-1]).symbols

    def _states(self, vocabulary: Vocabulary, boundary: int) -> list[Piece]:
        return [
            (start, start + length)
            for start in range(max(boundary - vocabulary.longest, 0), boundary)
            for length in vocabulary.piece_lengths(
                self.context[start : start + vocabulary.longest]
            )
            if start + length >= boundary
        ] or [(0, 0)]

    def _best_paths(
        self, vocabulary: Vocabulary, entry_tokens: list[Piece]
    ) -> tuple[dict, dict]:
        """Return each exit state's best score from every entry state, and backpointers for the first entry state."""
        scores_by_end = defaultdict(dict)
        backpointers = {}
        for entry_token, scores in zip(
            entry_tokens, np.where(np.eye(len(entry_tokens)), 0, -np.inf)
        ):
            scores_by_end[entry_token[1]][entry_token] = scores
        # Tokens never span two words, so all paths agree on the chunk's whole words and cross them in one transition.
        whole_words = _WHOLE_WORDS.search(self.context, self.start, self.stop)
        whole_words = whole_words.span() if whole_words else (self.stop, self.stop)
        for start in (
            *range(self.start, min(whole_words[0] + 1, self.stop)),
            *range(whole_words[1], self.stop),
        ):
            lookahead = self.context[start : start + vocabulary.longest]
            for token, scores in scores_by_end.pop(start, {}).items():
                if start == whole_words[0]:
                    lengths = [whole_words[1] - start]
                else:
                    lengths = vocabulary.follower_lengths(
                        "" if token == whole_words else self.context[slice(*token)],
                        lookahead,
                    )
                for length in lengths:
                    next_token = start, start + length
                    best_scores = scores_by_end[start + length].get(next_token)
                    if best_scores is None or scores[0] - 1 > best_scores[0]:
                        backpointers[next_token] = token
                    scores_by_end[start + length][next_token] = (
                        scores - 1
                        if best_scores is None
                        else np.maximum(best_scores, scores - 1)
                    )
        return {
            token: scores
            for token_scores in scores_by_end.values()
            for token, scores in token_scores.items()
        }, backpointers


def cut_into_chunks(text: str, size: int, margin: int) -> Iterator[Chunk]:
    """Yield chunks of ``size`` characters, ignoring word boundaries, with ``margin`` characters on each side."""
    for start in range(0, len(text), size):
        left_margin = min(start, margin)
        yield Chunk(
            text[start - left_margin : start + size + margin],
            left_margin,
            left_margin + min(size, len(text) - start),
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product, which gives the best scores across two adjacent chunks."""
    return (left[:, :, None] + right[None]).max(axis=1)


def boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary, including both ends, by tree reduction and backtracking."""
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [*map(max_plus, level[::2], level[1::2]), *level[len(level) // 2 * 2 :]]
        )
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        refined_states = []
        for pair_index, (entry_state, exit_state) in enumerate(zip(states, states[1:])):
            refined_states.append(entry_state)
            if 2 * pair_index + 1 < len(level):
                refined_states.append(
                    int(
                        (
                            level[2 * pair_index][entry_state]
                            + level[2 * pair_index + 1][:, exit_state]
                        ).argmax()
                    )
                )
        states = [*refined_states, states[-1]]
    return states
