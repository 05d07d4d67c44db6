"""Byte-pair encoding as a search over prefixes.

Merging pairs in order of rank gives every text exactly one segmentation. Two
neighbouring pieces occur in such a segmentation only if no merge across their
boundary came first, and a segmentation is right when this holds for all its
neighbours. So the last piece of each prefix follows from the last pieces of
shorter prefixes, by dynamic programming from left to right.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick

#: Answers kept about pairs of pieces; the table starts anew when it is full.
KEPT_PAIRS = 1_000_000


class Neighbours(dict):
    """Whether two pieces occur next to each other, worked out when first asked for."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= KEPT_PAIRS:
            self.clear()
        fit = self[pair] = self.merges.fit(*pair)
        return fit


class Followers(dict):
    """Whether each piece can follow a certain one, worked out when first asked for."""

    def __init__(self, merges: Merges, left: str):
        super().__init__()
        self.merges, self.left = merges, left

    def __missing__(self, right: str) -> bool:
        self.merges.n_answers += 1
        fit = self[right] = self.merges.fit(self.left, right)
        return fit


class Merges:
    """The merge order of a vocabulary.

    ``rank`` maps each piece of more than one symbol to its place in the merge
    order, lowest first; pieces may share a place. ``symbols`` are the pieces
    of one symbol. ``splits`` gives the pair each piece is merged from. Without
    it, any two neighbours whose concatenation is a piece can merge, and the
    pair is found on demand.
    """

    def __init__(self, rank: dict[str, int], symbols: Iterable[str], splits: dict[str, tuple[str, str]] | None = None):
        self.rank = rank
        self.listed = splits is not None
        self.splits = dict(splits or {})
        self.known = Neighbours(self)
        self.followers: dict[str, Followers] = {}
        self.n_answers = 0
        self.pieces = ahocorasick.Automaton()
        for piece in (*rank, *symbols):
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()

    def split(self, piece):
        """The pair that ``piece`` is merged from; None if merging never makes it."""
        if piece not in self.splits:
            pairs = ((piece[:n], piece[n:]) for n in range(1, len(piece)))
            self.splits[piece] = next((p for p in pairs if all(map(self.made, p)) and self.apart(*p, self.rank[piece])), None)
        return self.splits[piece]

    def made(self, piece) -> bool:
        return len(piece) == 1 or piece in self.rank and self.split(piece) is not None

    def apart(self, left, right, before: float = float("inf")) -> bool:
        """Whether no merge that ranks below ``before`` joins two neighbouring pieces.

        Undoes the merges next to the boundary, latest first. What touches the
        boundary at each time must not have been able to merge before the
        merge undone last. Of equal merges the leftmost comes first.
        """
        rank = self.rank
        while True:
            both = left + right
            if rank.get(both, before) < before and (not self.listed or self.splits[both] == (left, right)):
                return False
            of_left, of_right = rank.get(left, -1), rank.get(right, -1)
            if of_left > of_right:
                before, left = of_left, self.split(left)[1]
            elif of_right >= 0:
                before, right = of_right + 1, self.split(right)[0]
            else:
                return True

    def fit(self, left, right) -> bool:
        """Whether ``right`` occurs after ``left``, or at the start of a text if that is empty."""
        return self.made(right) and (not left or self.apart(left, right))

    def extend(self, last: list[str], text: str, found: Iterable[tuple[int, str]], offset: int = 0) -> None:
        """Append to ``last`` the last piece of every longer prefix of ``text``.

        ``last[n]`` is the last piece of the prefix of length n. ``found`` gives
        the pieces that occur in ``text`` beyond the known prefixes, by their
        last index (less ``offset``) and longest first. What no piece covers
        is a piece by itself.
        """
        known, size, shift = self.known, len(last), 1 - offset
        for end, piece in found:
            n = end + shift
            if n < size:
                continue
            if n > size:
                last.extend(text[size - 1:n - 1])
                size = n
            if known[last[n - len(piece)], piece]:
                last.append(piece)
                size += 1
        last.extend(text[size - 1:])

    def prefix_counts(self, text: str) -> list[int]:
        """Pieces in each prefix of ``text`` by its length, from the empty one on. Every symbol in it must be a piece."""
        followers = self.followers
        if self.n_answers >= KEPT_PAIRS:
            followers.clear()
            self.n_answers = 0
        if not followers:
            followers[""] = Followers(self, "")
        after, counts, size = [followers[""]], [0], 0  # after[n]: what can follow the last piece of the prefix of length n
        for end, piece in self.pieces.iter(text):
            if end < size:
                continue
            start = end + 1 - len(piece)
            if after[start][piece]:
                if piece not in followers:
                    followers[piece] = Followers(self, piece)
                after.append(followers[piece])
                counts.append(counts[start] + 1)
                size += 1
        return counts
