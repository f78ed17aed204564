"""Lease-based locking for folders that allow only one writer at a time."""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import timedelta

from pyarrow import fs

from docketry.sources.storage import open_filesystem

# A lease that is not renewed within this period is assumed to belong to a dead job and is ignored.
LEASE_DURATION = timedelta(minutes=2)


class ConcurrentWriteError(RuntimeError):
    """Another job is writing."""


@contextmanager
def sole_writer(root_uri: str, patience: timedelta) -> Iterator[None]:
    """Hold an exclusive write lock on the folder, waiting up to `patience` to acquire it.

    Each job writes its lease file before checking for others, so if two start concurrently, at least one detects it.
    """
    filesystem, lease_folder = open_filesystem(f"{root_uri}/_writers")
    lease_path = f"{lease_folder}/{uuid.uuid4().hex}"
    deadline = time.monotonic() + patience.total_seconds()

    def write_lease() -> None:
        with filesystem.open_output_stream(lease_path) as lease_file:
            lease_file.write(b"writing")

    def has_conflicting_lease() -> bool:
        mtime_by_path = {
            lease.path: lease.mtime
            for lease in filesystem.get_file_info(fs.FileSelector(lease_folder))
        }
        now = mtime_by_path.pop(lease_path)
        return any(
            now - renewed_at < LEASE_DURATION for renewed_at in mtime_by_path.values()
        )

    def run_heartbeat() -> None:
        while not stop_event.wait(LEASE_DURATION.total_seconds() / 8):
            with suppress(OSError):
                write_lease()

    filesystem.create_dir(lease_folder)
    write_lease()
    while has_conflicting_lease():
        filesystem.delete_file(lease_path)
        if time.monotonic() >= deadline:
            raise ConcurrentWriteError(
                f"another job is writing to {root_uri}; run this one again when it has finished"
            )
        time.sleep(random.uniform(0.1, 1))
        write_lease()

    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        filesystem.delete_file(lease_path)
