"""The commit manifest, which lists the Parquet directories that make up a store's tables.

Plain Parquet cannot replace several directories atomically, so an interrupted partition overwrite
loses or duplicates rows. Instead, jobs write only to new directories and then commit the next
manifest version. Readers use the latest manifest, so they see all of a job's changes or none.
"""

import json
from dataclasses import dataclass, field
from typing import Any

from fleetlake.storage.segments import Segment


@dataclass(frozen=True)
class Manifest:
    """The live segments, each table's chunk width in seconds, and job progress markers.

    ``writes`` is the total number of writes so far.
    """

    version: int = 0
    writes: int = 0
    segments: frozenset[Segment] = frozenset()
    widths: dict[str, int] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(
            {**vars(self), "segments": [vars(seg) for seg in self.segments]}
        )

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        """Deserialize a manifest produced by ``to_json``."""
        data = json.loads(text)
        return cls(
            **data | {"segments": frozenset(Segment(**seg) for seg in data["segments"])}
        )
