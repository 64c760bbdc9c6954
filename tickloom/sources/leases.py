"""Lease-based write locks that work across threads, processes and hosts.

A writer acquires a lease by creating its lock file exclusively, renews it by rewriting the file,
and releases it by deleting the file. If a waiting writer sees no renewal for a full lease term,
measured on its own clock, it marks the lease as abandoned and competes for the next numbered lock
file. Clocks are never compared across hosts, and no writer deletes another writer's file.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from tickloom.sources import files

TERM_SECONDS = 60.0
POLL_SECONDS = 0.05


class LeaseError(RuntimeError):
    """Raised when a write is rejected because it could conflict with another write."""


@dataclass
class _LeaseState:
    path: str
    undisturbed: bool = False


_held_leases: ContextVar[dict[str, _LeaseState]] = ContextVar("tenures")


class Lease:
    """An exclusive write lock on one resource, backed by lock files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    @contextmanager
    def held(self) -> Iterator[None]:
        """Wait for the lease and hold it. Reentrant: calls and steps in the block share it."""
        leases = _held_leases.get({})
        if self._folder in leases:
            if leases[self._folder].undisturbed:
                raise LeaseError(f"a rewrite is under way under {self._folder}")
            yield
            return
        path = self._acquire()
        token = _held_leases.set(leases | {self._folder: _LeaseState(path)})
        released = threading.Event()
        heartbeat = threading.Thread(
            target=self._renew, args=(path, released), daemon=True
        )
        heartbeat.start()
        try:
            yield
        finally:
            released.set()
            heartbeat.join()
            _held_leases.reset(token)
            files.release_lock(self._spark, path)

    @contextmanager
    def undisturbed(self) -> Iterator[None]:
        """Disable reentry within the block, rejecting even writers that share the held lease."""
        state = _held_leases.get()[self._folder]
        state.undisturbed = True
        try:
            yield
        finally:
            state.undisturbed = False

    def confirm(self) -> None:
        """Raise ``LeaseError`` if the lease was taken over while this process was stalled."""
        if _abandoned_marker(
            self._spark, _held_leases.get()[self._folder].path
        ).exists():
            raise LeaseError(f"the lease under {self._folder} was taken over")

    def _acquire(self) -> str:
        for generation in count():
            path = f"{self._folder}/{generation}"
            abandoned_marker = _abandoned_marker(self._spark, path)
            last_version = None
            last_changed_at = time.monotonic()
            while not abandoned_marker.exists():
                if files.try_acquire_lock(self._spark, path):
                    return path
                version = files.get_file_version(self._spark, path)
                if version is None or version != last_version:
                    last_version = version
                    last_changed_at = time.monotonic()
                elif time.monotonic() - last_changed_at > TERM_SECONDS:
                    abandoned_marker.write(True)
                time.sleep(POLL_SECONDS)

    def _renew(self, path: str, released: threading.Event) -> None:
        for renewal_count in count():
            if released.wait(TERM_SECONDS / 4):
                return
            files.JsonStateFile(self._spark, path).write(renewal_count)


def _abandoned_marker(spark: SparkSession, path: str) -> files.JsonStateFile:
    return files.JsonStateFile(spark, f"{path}.abandoned")
