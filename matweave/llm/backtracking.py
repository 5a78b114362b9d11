"""Linear-time byte-pair encoding (BPE) that uses backtracking instead of applying merges.

Two tokens are *compatible* if encoding their concatenated text returns the same two tokens. A
word's encoding is the unique tokenization in which all adjacent tokens are compatible. The search
runs left to right: try the longest matching token, fall back to shorter ones, and backtrack when
none is compatible. Every prefix also has a unique encoding, so each position is entered at most
once.
"""

import math
from collections.abc import Sequence

import ahocorasick

_NONE = -1
_PAIR_CACHE_SIZE = 200_000


class BacktrackingEncoder:
    """BPE encoder that identifies tokens by rank: the single-character ``alphabet``, then one per merge."""

    def __init__(self, alphabet: Sequence[str], merges: Sequence[tuple[int, int]]):
        self._n_letters = len(alphabet)
        self._halves = [(_NONE, _NONE)] * len(alphabet) + list(merges)
        self._merged = {pair: rank for rank, pair in enumerate(merges, len(alphabet))}
        self._compatible: dict[int, bool] = {}

        # A merged token is unreachable if earlier merges never leave its two parts adjacent.
        token_texts = list(alphabet)
        reachable = [True] * len(alphabet)
        for rank, (left, right) in enumerate(merges, len(alphabet)):
            token_texts.append(token_texts[left] + token_texts[right])
            reachable.append(
                reachable[left]
                and reachable[right]
                and self._seam_holds(left, right, rank)
            )
        token_ranks = {
            text: rank for rank, text in enumerate(token_texts) if reachable[rank]
        }

        self._lengths = [len(text) for text in token_texts]
        self._next_shorter = [
            next(
                (
                    token_ranks[text[:n]]
                    for n in range(len(text) - 1, 0, -1)
                    if text[:n] in token_ranks
                ),
                _NONE,
            )
            for text in token_texts
        ]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, rank in token_ranks.items():
            self._matcher.add_word(text, rank)
        self._matcher.make_automaton()

    def _seam_holds(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Merges are undone in reverse order. The subtokens on either side of the boundary must not merge
        with each other before one is consumed within its own token. Equal-rank merges apply left to right.
        """
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < self._n_letters and right < self._n_letters:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _fits(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible. Results are cached lazily, as there are billions of pairs."""
        cache_key = left << 32 | right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._seam_holds(left, right)
        return is_compatible

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ranks. All of its characters must be in the alphabet."""
        lengths = self._lengths
        longest_match = [_NONE] * (len(word) + 1)
        for last_index, token in self._matcher.iter(word):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        dead_ends: set[int] = set()
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == _NONE:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            elif (end := position + lengths[token]) not in dead_ends and (
                not tokens or self._fits(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            token = self._next_shorter[token]
        return tokens
