"""Lease-based lock that allows only one writer per store at a time.

A job creates its own lease file in a shared directory, then checks for other lease files. If two
jobs race, at least one sees the other and backs off. No atomic rename is required, so this also
works on object stores. A killed job's lease expires because it is no longer renewed.
"""

import random
import threading
import time
import uuid
from datetime import timedelta
from typing import Self

from fleetlake.functions.times import MINUTE
from fleetlake.storage.files import HadoopFileSystem

LEASE_DURATION = MINUTE

_RENEWALS_PER_LEASE = 6
_MAX_PAUSE_SECONDS = 0.2


class StoreBusyError(RuntimeError):
    """Another job is writing to the store. Nothing was committed; retry the job."""


class WriterLease:
    """Context manager for an exclusive write lease. Waits up to ``timeout`` to acquire it."""

    def __init__(
        self, files: HadoopFileSystem, folder: str, timeout: timedelta
    ) -> None:
        self._files = files
        self._folder = folder
        self._patience = timeout
        self._name = uuid.uuid4().hex
        self._path = f"{folder}/{self._name}"
        self._ended = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._safe_until = 0.0

    def __enter__(self) -> Self:
        deadline = time.monotonic() + self._patience.total_seconds()
        while not self._try_to_take():
            self._files.remove_own(self._path)
            if time.monotonic() >= deadline:
                raise StoreBusyError(f"another job holds a lease in {self._folder}")
            time.sleep(random.uniform(0, _MAX_PAUSE_SECONDS))
        self._renewer.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._ended.set()
        self._renewer.join()
        self._files.remove_own(self._path)

    def confirm(self) -> None:
        """Raise if this job stalled long enough that another may have acquired the lease."""
        if time.monotonic() > self._safe_until:
            raise StoreBusyError(f"the lease in {self._folder} ran out")

    def _try_to_take(self) -> bool:
        self._renew()
        lease_mtimes = self._files.modification_seconds(self._folder)
        expiry_cutoff = lease_mtimes.pop(self._name) - LEASE_DURATION.total_seconds()
        return all(mtime < expiry_cutoff for mtime in lease_mtimes.values())

    def _renew(self) -> None:
        start_time = time.monotonic()
        self._files.touch(self._path)
        self._safe_until = start_time + LEASE_DURATION.total_seconds() * (
            1 - 1 / _RENEWALS_PER_LEASE
        )

    def _keep_renewing(self) -> None:
        renewal_interval = LEASE_DURATION.total_seconds() / _RENEWALS_PER_LEASE
        while (
            not self._ended.wait(renewal_interval)
            and time.monotonic() <= self._safe_until
        ):
            self._renew()
