"""Batch Viterbi segmentation that reuses computation across words with common prefixes.

Processing words in sorted order is a depth-first traversal of their trie. The search keeps the forward state of
each prefix on the current path, so only the characters after the common prefix are processed for the next word.

For a unigram model, the best path has the highest total score. A BPE model's scores are merge ranks, whose sum
is meaningless. Instead, a transition is valid only if BPE encodes the two concatenated pieces as the same pair.
Exactly one path has only valid transitions, and it equals the BPE output (Berglund and van der Merwe, 2023).
"""

from collections.abc import Iterable, Iterator, Sequence
from math import inf

# Subtracted from a unigram model's lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 1 << 19

# The best path to the end of a prefix: its score, its last piece, and the ids of that piece.
State = tuple[float, str, Sequence[int]]


class PieceViterbi:
    """Segments words using ``pieces``, a mapping from piece to (id, score).

    Out-of-vocabulary characters fall back to ``byte_ids``, or to ``unknown_id`` if there are none.
    """

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        is_bpe: bool,
        byte_ids: Sequence[int],
        unknown_id: int,
    ):
        self.pieces = pieces
        self.merges = is_bpe
        self.byte_ids = byte_ids
        self.unknown_id = unknown_id
        self.unknown_score = (
            min((score for _, score in pieces.values()), default=0) - _UNKNOWN_PENALTY
        )
        # Index all piece suffixes, so a backward scan can stop as soon as no piece ends with the substring.
        self.endings = {
            piece[start:]: None for piece in pieces for start in range(len(piece))
        } | pieces
        self.pairs: dict[tuple[str, str], bool] = {}

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, Sequence[int]]]:
        """Yield each word with its token ids, in sorted order."""
        advance = self._advance_merges if self.merges else self._advance_scores
        path: list[State] = [(0.0, "", ())]
        prev_word = ""
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(advance(word, end, path))
            prev_word = word
            yield word, _backtrack(path)

    def _advance_scores(self, word: str, end: int, path: list[State]) -> State:
        best = (
            (-inf, "", ())
            if word[end - 1] in self.pieces
            else self._unknown(word[end - 1], path[-1])
        )
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            entry = self.endings.get(piece, False)
            if entry is False:
                break
            if entry and path[start][0] + entry[1] >= best[0]:
                best = (path[start][0] + entry[1], piece, entry[:1])
        return best

    def _advance_merges(self, word: str, end: int, path: list[State]) -> State:
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            entry = self.endings.get(piece, False)
            if entry is False:
                break
            if entry:
                prev_piece = path[start][1]
                allowed = self.pairs.get((prev_piece, piece))
                if allowed or allowed is None and self._may_follow(prev_piece, piece):
                    return 0.0, piece, entry[:1]
        return self._unknown(word[end - 1], path[-1])

    def _unknown(self, character: str, prev_state: State) -> State:
        ids = (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )
        return prev_state[0] + self.unknown_score, character, ids

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) rebuild this pair from its characters."""
        parts = list(prev_piece + piece)
        while True:
            best_idx, best_score = None, -inf
            for i in range(len(parts) - 1):
                entry = self.pieces.get(parts[i] + parts[i + 1])
                if entry and entry[1] > best_score:
                    best_idx, best_score = i, entry[1]
            if best_idx is None:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        if len(self.pairs) >= _PAIR_CACHE_SIZE:
            self.pairs.clear()
        allowed = self.pairs[prev_piece, piece] = parts == (
            [prev_piece, piece] if prev_piece else [piece]
        )
        return allowed


def _backtrack(path: list[State]) -> Sequence[int]:
    reversed_ids, end = [], len(path) - 1
    while end:
        _, piece, ids = path[end]
        reversed_ids += ids[::-1]
        end -= len(piece)
    return tuple(reversed_ids[::-1])
