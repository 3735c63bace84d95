"""Token ids of many texts through a table of their distinct pieces."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np

# Forget the learned pieces beyond this number, to bound a task's memory.
MOST_PIECES = 600_000
# Encode so many pieces at once: an encoder's results take far more memory than their ids.
ENCODED_AT_ONCE = 20_000
# Gather the ids of so many pieces at once: their places take several times the room of the ids.
GATHERED_AT_ONCE = 100_000


class PieceTable:
    """Remembers the ids of every piece it has encoded and gathers ids for lists of pieces."""

    def __init__(self, encode_all: Callable[[list[str]], Iterable[Sequence[int]]], most: int = MOST_PIECES):
        self.encode_all, self.most = encode_all, most
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.flat, self.starts = array("i"), array("q", [0])

    def learn(self, pieces: list[str]) -> None:
        """Encode the pieces that are new; ``pieces`` are distinct."""
        if len(self.rows) > self.most:
            self.clear()
        new = [p for p in pieces if p not in self.rows]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at:at + ENCODED_AT_ONCE]
            for piece, ids in zip(some, self.encode_all(some)):
                self.rows[piece] = len(self.rows)
                self.flat.extend(ids)
                self.starts.append(len(self.flat))

    def ids(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in these table rows, one after another, and how many each piece has."""
        flat, starts = np.frombuffer(self.flat, np.int32), np.frombuffer(self.starts, np.int64)
        counts = starts[rows + 1] - starts[rows]
        found, done = np.empty(counts.sum(), np.int32), 0
        for at in range(0, len(rows), GATHERED_AT_ONCE):
            some = counts[at:at + GATHERED_AT_ONCE]
            ends = np.cumsum(some)
            places = np.repeat(starts[rows[at:at + GATHERED_AT_ONCE]] - (ends - some), some) + np.arange(ends[-1])
            found[done:done + ends[-1]] = flat[places]
            done += ends[-1]
        return found, counts
