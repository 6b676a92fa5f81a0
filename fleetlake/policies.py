"""Policies for rollup refresh and for raw chunk compaction and retention."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from fleetlake.functions.times import DAY, HOUR, MINUTE

MIN_REFRESH_BUCKETS = 2


@dataclass(frozen=True)
class RefreshPolicy:
    """Refresh ``[as_of - start_offset, as_of - end_offset)``; ``None`` leaves a side unbounded.

    A window narrower than two buckets might not contain a complete bucket, so it is rejected.
    """

    start_offset: timedelta | None = 10 * MINUTE
    end_offset: timedelta | None = MINUTE

    def __post_init__(self) -> None:
        if self.start_offset is None or self.end_offset is None:
            return
        if self.start_offset - self.end_offset < MIN_REFRESH_BUCKETS * MINUTE:
            raise ValueError(
                f"refresh offsets {self.start_offset} and {self.end_offset}"
                f" span fewer than {MIN_REFRESH_BUCKETS} one-minute buckets"
            )

    def window(self, as_of: datetime) -> tuple[datetime | None, datetime | None]:
        """Return the start and end of the refresh window relative to ``as_of``."""
        start = None if self.start_offset is None else as_of - self.start_offset
        end = None if self.end_offset is None else as_of - self.end_offset
        return start, end


@dataclass(frozen=True)
class Policies:
    """A store's refresh, compaction and retention policies. A ``None`` age disables that policy."""

    refresh: RefreshPolicy = RefreshPolicy()
    compact_after: timedelta | None = HOUR
    drop_after: timedelta | None = 7 * DAY

    def to_seconds(self) -> dict[str, float | None]:
        """Serialize the policies as durations in seconds, to be persisted with the store."""
        durations = {
            "start_offset": self.refresh.start_offset,
            "end_offset": self.refresh.end_offset,
            "compact_after": self.compact_after,
            "drop_after": self.drop_after,
        }
        return {
            name: None if duration is None else duration.total_seconds()
            for name, duration in durations.items()
        }

    @classmethod
    def from_seconds(cls, serialized: dict[str, float | None]) -> "Policies":
        """Deserialize policies from the output of ``to_seconds``."""
        durations = {
            name: None if seconds is None else timedelta(seconds=seconds)
            for name, seconds in serialized.items()
        }
        refresh = RefreshPolicy(durations["start_offset"], durations["end_offset"])
        return cls(refresh, durations["compact_after"], durations["drop_after"])
