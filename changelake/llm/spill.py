"""Arrays and a priority queue that spill to files when they exceed a task's memory limit."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import Self

import numpy as np

from changelake.llm.tasks import resolve_filesystem

MAX_KEY = np.iinfo(np.int64).max
MIN_KEY = np.iinfo(np.int64).min


class ScratchSpace:
    """Spill files for one task attempt, in a shared directory. Each is deleted on release or on context exit.

    ``memory`` is the number of bytes a single array or queue may hold before it spills.
    """

    def __init__(self, location: str, memory_bytes: int):
        self.memory, self.spilled_bytes = memory_bytes, 0
        self._location, self._made = location, {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for path in list(self._made):
            self.release(path)

    def write(self, blocks: Iterable[np.ndarray]) -> str:
        filesystem, directory = resolve_filesystem(self._location)
        filesystem.create_dir(directory)
        path = f"{directory}/spill-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(path) as file:
            self._made[path] = filesystem
            self.spilled_bytes += sum(file.write(block.tobytes()) for block in blocks)
        return path

    def read(self, path: str, start: int = 0, size: int | None = None) -> memoryview:
        """Read bytes from a spill file, memory-mapped if the directory is mounted locally and fetched otherwise."""
        with self._made[path].open_input_file(path) as file:
            file.seek(start)
            return memoryview(file.read_buffer(size))

    def release(self, path: str) -> None:
        if filesystem := self._made.pop(path, None):
            filesystem.delete_file(path)

    def array(
        self, blocks: Iterable[np.ndarray], dtype: type, stack: ExitStack
    ) -> np.ndarray:
        """Concatenate blocks into a flat read-only array. A large array is backed by a file until ``stack`` closes."""
        blocks, buffered, size = (
            (np.asarray(block, dtype).ravel() for block in blocks),
            [np.empty(0, dtype)],
            0,
        )
        for block in blocks:
            buffered.append(block)
            if (size := size + block.nbytes) > self.memory:
                path = self.write(
                    block for part in (buffered, blocks) for block in part
                )
                stack.callback(self.release, path)
                return np.frombuffer(self.read(path), dtype)
        return np.concatenate(buffered)


class SpillingQueue:
    """A min-priority queue of integer tuples, keyed on the first column, with bulk push and pop.

    The smallest tuples, up to a boundary key, are kept sorted in a small *head* buffer. The rest are stored in sorted
    runs, which are merged and spilled to a file whenever they exceed the memory limit. Keys must be distinct.
    """

    def __init__(self, scratch: ScratchSpace, width: int, head_rows: int):
        self._scratch = scratch
        self._head_rows = head_rows
        self._head = np.empty((0, width), np.int64)
        self._fence = MIN_KEY
        self._unsorted: list[np.ndarray] = []
        self._runs: list[_SortedRun] = []
        self._files: list[_SortedRun] = []
        self._held = 0

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must already be sorted by key."""
        split_index = tuples[:, 0].searchsorted(self._fence, "right")
        if split_index:
            merged = sort_tuples([self._head, tuples[:split_index]])
            self._head = merged[: 2 * self._head_rows]
            if len(merged) > len(self._head):
                self._fence = self._head[-1, 0]
                self._defer(merged[len(self._head) :])
        if split_index < len(tuples):
            self._defer(tuples[split_index:])

    def peek(self) -> np.ndarray:
        """Return a sorted batch of the smallest tuples, which is empty only if the queue is empty."""
        if not len(self._head):
            self._refill()
        return self._head

    def pop(self, count: int) -> None:
        self._head = self._head[count:]

    def drain(self) -> Iterator[np.ndarray]:
        while len(head := self.peek()):
            self.pop(len(head))
            yield head

    def _defer(self, tuples: np.ndarray) -> None:
        self._unsorted.append(tuples)
        self._held += tuples.nbytes
        if self._held > self._scratch.memory:
            merged = sort_tuples([*(run.front for run in self._runs), *self._unsorted])
            self._files.append(
                _SortedRun(
                    merged[:0].copy(),
                    self._scratch,
                    self._scratch.write([merged]),
                    len(merged),
                )
            )
            self._runs, self._unsorted, self._held = [], [], 0

    def _refill(self) -> None:
        if self._unsorted:
            # Merge runs of similar size to keep the number of runs logarithmic.
            size = sum(map(len, self._unsorted))
            while self._runs and len(self._runs[-1].front) <= size:
                size += len(self._runs[-1].front)
                self._unsorted.append(self._runs.pop().front)
            self._runs.append(_SortedRun(sort_tuples(self._unsorted)))
            self._unsorted = []
        if not (runs := self._runs + self._files):
            return
        self._fence = min(run.horizon(self._head_rows) for run in runs)
        keys = np.concatenate([run.front[: self._head_rows, 0] for run in runs])
        kth = min(self._head_rows, len(keys)) - 1
        self._fence = min(self._fence, np.partition(keys, kth)[kth])
        self._head = sort_tuples(
            [run.take(self._fence, self._head_rows) for run in runs]
        )
        self._runs, self._files = [run for run in self._runs if run], [
            run for run in self._files if run
        ]
        self._held = sum(run.front.nbytes for run in self._runs)


class _SortedRun:
    """A sorted run of tuples: an in-memory buffer, ``front``, optionally followed by more in a spill file."""

    def __init__(
        self,
        front: np.ndarray,
        scratch: ScratchSpace | None = None,
        path: str = "",
        spilled_rows: int = 0,
    ):
        self.front = front
        self._scratch = scratch
        self._path = path
        self._stored = spilled_rows
        self._read = 0

    def __bool__(self) -> bool:
        return len(self.front) > 0 or self._read < self._stored

    def horizon(self, n_rows: int) -> int:
        """Buffer the next ``n_rows`` tuples and return the last one's key, or ``MAX_KEY`` if fewer remain."""
        if len(self.front) < n_rows and (
            count := min(n_rows, self._stored - self._read)
        ):
            row_bytes = self.front.itemsize * self.front.shape[1]
            block = np.frombuffer(
                self._scratch.read(
                    self._path, self._read * row_bytes, count * row_bytes
                ),
                np.int64,
            )
            self.front, self._read = (
                np.concatenate([self.front, block.reshape(count, -1)]),
                self._read + count,
            )
            if self._read == self._stored:
                self._scratch.release(self._path)
        return self.front[n_rows - 1, 0] if len(self.front) >= n_rows else MAX_KEY

    def take(self, max_key: int, max_rows: int) -> np.ndarray:
        count = self.front[:max_rows, 0].searchsorted(max_key, "right")
        taken, self.front = self.front[:count], self.front[count:]
        return taken


def sort_tuples(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate ``parts`` and sort by the first column; already sorted parts only need merging."""
    tuples = np.concatenate(parts)
    return tuples.take(tuples[:, 0].argsort(kind="stable"), axis=0)
