"""Byte-level BPE vocabulary, indexed for finding the last token of a prefix."""

import base64
from math import inf
from pathlib import Path


class Vocabulary:
    """Tokens indexed by rank, their merge pairs (`halves`), and an Aho-Corasick automaton.

    The automaton state is the longest suffix of the input so far that is also a token prefix.
    `longest` maps each state to the longest token ending there, and `shorter` maps each token to
    the longest token that is a proper suffix of it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = [len(token or b"") for token in self.tokens]

        # Tokens that are unreachable by merging are only used when they match an entire piece.
        reachable = {token: rank for token, rank in ranks.items() if len(token) == 1}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, token in enumerate(self.tokens):
            for split in range(1, self.sizes[rank]):
                pair = reachable.get(token[:split]), reachable.get(token[split:])
                if None not in pair and self.stay_apart(*pair, until=rank):
                    reachable[token], self.halves[rank] = rank, pair
                    break

        prefixes = dict.fromkeys(
            token[:end] for token in reachable for end in range(len(token) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.moves = {
            states[p[:-1]] * 256 + p[-1]: state for p, state in states.items() if p
        }
        self.fallback = [
            _lookup_longest_suffix(prefix[1:], states) for prefix in states
        ]
        self.longest = [_lookup_longest_suffix(prefix, reachable) for prefix in states]
        self.shorter = [
            _lookup_longest_suffix((token or b"")[1:], reachable)
            for token in self.tokens
        ]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its merge rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def stay_apart(self, left: int, right: int, until: float = inf) -> bool:
        """Return True if no merge with a rank below `until` crosses the boundary of two tokens.

        Undoes each token's merges in reverse order, checking at each step whether the pair at the
        boundary would have been merged first.
        """
        while self.ranks.get(self.tokens[left] + self.tokens[right], inf) >= until:
            if left in self.halves and (left > right or right not in self.halves):
                until, left = left, self.halves[left][1]
            elif right in self.halves:
                until, right = right + 1, self.halves[right][0]
            else:
                return True
        return False


def _lookup_longest_suffix(text: bytes, lookup: dict[bytes, int]) -> int:
    for start in range(len(text) + 1):
        if (value := lookup.get(text[start:])) is not None:
            return value
    return -1
