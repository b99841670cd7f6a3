"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files that are deleted when the task ends, so retries see no leftover state.
"""

import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class SpillStorage(NamedTuple):
    """Spill settings: each array or queue holds up to ``memory_bytes`` in memory, then spills to ``folder`` if set."""

    folder: str | None
    memory_bytes: int

    def spills(self, size: int) -> bool:
        return self.folder is not None and size > self.memory_bytes

    def zeros(self, length: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        """Return a writable zero-filled array, memory-mapped if it needs to spill."""
        if not self.spills(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillableArray:
    """An append-only array whose length is not known until all chunks are written."""

    def __init__(
        self,
        scratch: SpillStorage,
        dtype: np.typing.DTypeLike,
        chunks: Iterable[np.ndarray] = (),
    ):
        self._scratch, self._dtype = scratch, dtype
        self._file = tempfile.SpooledTemporaryFile(
            scratch.memory_bytes if scratch.folder else 0, dir=scratch.folder
        )
        for chunk in chunks:
            self.append(chunk)

    def append(self, chunk: np.typing.ArrayLike) -> None:
        self._file.write(np.asarray(chunk, self._dtype).tobytes())

    def finish(self) -> np.ndarray:
        """Close the buffer and return all appended values as a read-only array."""
        with self._file as file:
            size = file.tell()
            file.seek(0)
            if self._scratch.spills(size):
                return np.asarray(np.memmap(file, self._dtype, "r"))
            return np.frombuffer(file.read(), self._dtype)


class BucketQueue:
    """A priority queue of integer pairs, passed as arrays of shape ``(2, n)``. Each bucket is FIFO."""

    def __init__(self, scratch: SpillStorage):
        self._scratch = scratch
        self._buckets = defaultdict(deque)
        self._held = 0
        self._file = None

    def push(self, bucket: int, pairs: np.ndarray) -> None:
        pairs = np.array(pairs, np.int64)
        if not self._scratch.spills(self._held + pairs.nbytes):
            self._held += pairs.nbytes
            self._buckets[bucket].append(pairs)
            return
        self._file = self._file or tempfile.TemporaryFile(dir=self._scratch.folder)
        self._buckets[bucket].append(
            (self._file.seek(0, 2), self._file.write(pairs.tobytes()))
        )

    def pop(self, bucket: int, min_pairs: int) -> np.ndarray:
        """Dequeue whole chunks, oldest first, until they total at least ``min_pairs`` pairs or the bucket is empty."""
        queue = self._buckets[bucket]
        chunks = [np.empty((2, 0), np.int64)]
        while queue and min_pairs > 0:
            chunks.append(self._load(queue.popleft()))
            min_pairs -= chunks[-1].shape[1]
        return np.concatenate(chunks, axis=1)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _load(self, entry: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(entry, np.ndarray):
            self._held -= entry.nbytes
            return entry
        offset, size = entry
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), np.int64).reshape(2, -1)
