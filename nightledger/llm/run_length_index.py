"""A run-length compressed Burrows-Wheeler index over a collection of short texts.

Repetitive texts give long runs in the transform, so the index keeps two numbers per
run instead of one per character.  With samples at the runs that matter it answers
one question for every place of every text: which is the first document that holds
the next ``width`` bytes?
"""

from __future__ import annotations

import numpy as np


def _ranks(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each suffix, and a number that equal ``width``-byte starts share.

    Ranks double the length they look at until no two suffixes are equal.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.ndarray((n,), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    rank = np.unique(keys, return_inverse=True)[1].astype(np.int64)
    length, start = 8, None
    while True:
        if start is None and 2 * length > width:
            start = rank * (n + 1) + np.concatenate([rank[width - length :] + 1, np.zeros(width - length, np.int64)])[:n]
        if rank.max() == n - 1:
            return rank, rank if start is None else start
        # A suffix that ends within the length comes before longer ones that begin like it.
        after = np.minimum(n - np.arange(n), length)
        after[: max(0, n - length)] = rank[length:] + length + 1
        rank = np.unique(rank * (n + length + 1) + after, return_inverse=True)[1].astype(np.int64)
        length *= 2


class RunLengthIndex:
    """The index of equally long rows of bytes, of which ``lengths`` bytes each are text."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, docs: np.ndarray, width: int):
        m, size = rows.shape
        text = np.zeros((m, size + 1), np.uint8)  # every text ends before a zero byte
        text[:, :size] = np.where(np.arange(size) < lengths[:, None], rows, 0)
        text = text.ravel()
        rank, start = _ranks(text, width)
        order = np.argsort(rank)
        # Row 0 is the empty suffix, so that every byte has a row before which it stands.
        signed = text.astype(np.int16)
        last = np.concatenate([signed[-1:], np.where(order > 0, signed[order - 1], -1)])
        moved = np.empty(len(last), np.int64)
        moved[np.argsort(last, kind="stable")] = np.arange(len(last))
        # Within a run, rows move on side by side: its first row and where that goes are enough.
        self.run = np.flatnonzero(np.concatenate([[True], last[1:] != last[:-1]]))
        self.target = moved[self.run]
        # Samples: where the rows with a new start of ``width`` bytes begin, and their first document.
        ordered = start[order]
        group = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        place, of = order % (size + 1), order // (size + 1)
        held = np.where(place + width <= lengths[of], docs[of], np.iinfo(np.int64).max)
        self.group, self.first = group + 1, np.minimum.reduceat(held, group)
        self.ends = rank[np.arange(m) * (size + 1) + size] + 1
        self.size = size

    def first_documents(self, width: int) -> np.ndarray:
        """Per text and place, the first document that holds the ``width`` bytes from there.

        All texts are streamed backwards at once, one byte at a step.
        """
        out = np.empty((len(self.ends), self.size - width + 1), np.int64)
        row = self.ends
        for place in range(self.size - 1, -1, -1):
            run = np.searchsorted(self.run, row, "right") - 1
            row = self.target[run] + row - self.run[run]
            if place < out.shape[1]:
                out[:, place] = self.first[np.searchsorted(self.group, row, "right") - 1]
        return out
