"""A per-task log of completed calls, written to a mounted file system outside Spark's atomic output commit."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from pathlib import Path


class Journal:
    """An append-only log stored in a directory, with one JSON Lines file per task attempt."""

    def __init__(self, directory: str):
        self._file = Path(directory, f"{uuid.uuid4().hex}.json")
        self._file.parent.mkdir(parents=True, exist_ok=True)

    def records(self) -> Iterator[dict]:
        """Yield the records written by previous task attempts, skipping truncated lines."""
        for path in self._file.parent.iterdir():
            with path.open("rb") as f:
                yield from (json.loads(line) for line in f if line.endswith(b"\n"))

    def add(self, record: dict) -> None:
        """Append one record. The file is closed after each write so that network file systems flush it."""
        with self._file.open("ab") as f:
            f.write(json.dumps(record, ensure_ascii=False).encode() + b"\n")
