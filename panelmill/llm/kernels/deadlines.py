"""Compute one period of an earliest-deadline-first (EDF) schedule in independent segments.

A segment depends on earlier segments only through their backlog of blocks. Those blocks are already released and
can fill any of its slots, so the segment serves the earliest deadlines among the backlog and the blocks it would serve
with no backlog. Simulating each segment once with an empty backlog is therefore enough to derive every segment's
initial state.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

# Split longer runs so that each one can be expanded in memory.
_MAX_RUN_LENGTH = 10_000


class PeriodicSchedule:
    """EDF schedule for groups of sources, each specified as (positive weight per source, number of sources).

    Sources are indexed from 0 in group order, and deadline ties go to the lower index. Sources within a group are
    therefore served round-robin, and the per-group count of blocks ``served`` fully describes the schedule's state.

    Attributes:
        length: The number of slots.
    """

    def __init__(self, groups: Sequence[tuple[int, int]]):
        self._groups = [(weight, size) for weight, size in groups]
        self._firsts = np.cumsum([0, *(size for _, size in groups)]).tolist()
        self.length = sum(weight * size for weight, size in groups)

    def runs(
        self, start: int, stop: int, served: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (group, first source, round, first slot, length) for each run of consecutive sources in one round."""
        served, slot, ready_heap = list(map(int, served)), start, []
        pending_heap = sorted(
            (self._release(group, count), group) for group, count in enumerate(served)
        )
        while slot < stop:
            while pending_heap and pending_heap[0][0] <= slot:
                _, group = heapq.heappop(pending_heap)
                heapq.heappush(
                    ready_heap, (self._deadline(group, served[group]), group)
                )
            next_event_slot = min(pending_heap[0][0], stop) if pending_heap else stop
            if not ready_heap:
                slot = next_event_slot
                continue
            _, group = heapq.heappop(ready_heap)
            _, size = self._groups[group]
            round_index, source_offset = divmod(served[group], size)
            length = min(size - source_offset, next_event_slot - slot, _MAX_RUN_LENGTH)
            yield group, self._firsts[group] + source_offset, round_index, slot, length
            served[group] += length
            slot += length
            heapq.heappush(pending_heap, (self._release(group, served[group]), group))

    def trial(self, start: int, stop: int) -> np.ndarray:
        """Simulate a segment with no backlog at `start` and return the state at `stop`."""
        served = [
            -(-start * weight // self.length) * size for weight, size in self._groups
        ]
        for group, *_, length in self.runs(start, stop, served):
            served[group] += length
        return np.array(served, np.int64)

    def state_at(
        self, stop: int, initial_state: np.ndarray, trial_state: np.ndarray
    ) -> np.ndarray:
        """Compute the actual state at the end of a segment from its initial state and its `trial` result."""
        due = [stop * weight // self.length * size for weight, size in self._groups]
        served = np.maximum(initial_state, due)
        deadline_order = sorted(
            range(len(due)), key=lambda group: self._deadline(group, due[group])
        )
        cumulative_extra = np.minimum(
            np.cumsum((trial_state - served)[deadline_order]), stop - served.sum()
        )
        served[deadline_order] += np.diff(cumulative_extra, prepend=0)
        return served

    def _release(self, group: int, served: int) -> int:
        weight, size = self._groups[group]
        return served // size * self.length // weight

    def _deadline(self, group: int, served: int) -> int:
        weight, size = self._groups[group]
        return -(-(served // size + 1) * self.length // weight)
