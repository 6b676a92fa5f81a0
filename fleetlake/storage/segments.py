"""Segments: the Parquet directories that make up a table."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from datetime import datetime

from fleetlake.functions.times import EPOCH, SECOND, micros


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files produced by one write to one chunk (time partition) of a table.

    The chunk starts at epoch second ``chunk`` and spans ``seconds``. ``serial`` is the store-wide
    write sequence number. A readings segment is ``counted`` once the rollup includes all its rows.
    """

    table: str
    write: str
    chunk: int
    seconds: int
    size_bytes: int
    serial: int
    cold_root: str | None = None
    compacted: bool = False
    counted: bool = False

    @property
    def start_micros(self) -> int:
        """Chunk start in epoch microseconds. A faulty clock can put it outside datetime's range."""
        return self.chunk * micros(SECOND)

    @property
    def end_micros(self) -> int:
        """Exclusive chunk end in epoch microseconds."""
        return (self.chunk + self.seconds) * micros(SECOND)

    def ends_by(self, timestamp: datetime) -> bool:
        """Return whether the entire chunk is before ``timestamp``."""
        return (self.chunk + self.seconds) * SECOND <= timestamp - EPOCH

    def starts_before(self, timestamp: datetime) -> bool:
        """Return whether any part of the chunk is before ``timestamp``."""
        return self.chunk * SECOND < timestamp - EPOCH

    def table_folder(self, root: str) -> str:
        """Return the table directory in this segment's storage tier."""
        return f"{self.cold_root or root}/{self.table}"

    def write_folder(self, root: str) -> str:
        """Return the directory shared by all segments of the same write."""
        return f"{self.table_folder(root)}/write={self.write}"

    def folder(self, root: str) -> str:
        """Return the directory containing the segment's files."""
        return f"{self.write_folder(root)}/chunk={self.chunk}"


def group_segments(
    segments: Iterable[Segment],
    key: Callable[[Segment], Hashable] = lambda seg: seg.chunk,
) -> dict[Hashable, list[Segment]]:
    """Group segments by ``key``, which defaults to their chunk."""
    groups = defaultdict(list)
    for segment in segments:
        groups[key(segment)].append(segment)
    return groups


def total_bytes(segments: Iterable[Segment]) -> int:
    """Return the total size of the segments' data files."""
    return sum(segment.size_bytes for segment in segments)


def find_overlapping_segments(
    segments: Iterable[Segment], others: list[Segment]
) -> list[Segment]:
    """Return the ``segments`` that overlap ``others`` in time. ``others`` must share one width."""
    intervals = sorted({(other.end_micros, other.start_micros) for other in others})
    ends = [end for end, _ in intervals]

    def has_overlap(segment: Segment) -> bool:
        index = bisect_right(ends, segment.start_micros)
        return index < len(intervals) and intervals[index][1] < segment.end_micros

    return list(filter(has_overlap, segments))
