"""Update a folder through journaled renames, so that an interrupted swap can be completed later.

Everything except the current data is stored in a sidecar folder that readers do not see::

    <folder>.aside/staged/    files that are written but not yet committed
    <folder>.aside/pending/   the rename journal of each swap in progress
    <folder>.aside/retired/   files that were replaced
    <folder>.aside/notes/     commit markers of completed batches

This module never deletes files. The cost of a swap is independent of the number of earlier swaps.
"""

import json
import posixpath
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from eventdock.sources.folder import Folder

# Source and target paths, both relative to the sidecar folder.
Move = tuple[str, str]


class SwapManager:
    """Applies and recovers the swaps of one folder."""

    def __init__(self, spark: SparkSession, path: str):
        path = path.rstrip("/")
        self.aside = Folder(spark, f"{path}.aside")
        self._name = posixpath.basename(path)

    def in_place(self, name: str) -> str:
        """Return the path of an entry in the managed folder, relative to the sidecar folder."""
        return f"../{self._name}/{name}"

    def retiring(self, name: str) -> Move:
        """Return the move that takes an entry from the managed folder to ``retired/``."""
        return self.in_place(name), f"retired/{name}"

    def apply(self, moves: Sequence[Move], marker: str | None = None) -> None:
        """Journal and execute the moves. With a ``marker``, the journal is kept under that name."""
        name = f"{uuid.uuid4().hex}.json"
        commit_move = f"pending/{name}", (
            f"notes/{marker}.json" if marker else f"retired/{name}"
        )
        moves = [*moves, commit_move]
        self.aside.publish_text(f"pending/{name}", json.dumps(moves))
        self._make(moves)

    def finish(self) -> None:
        """Complete any interrupted swap by replaying its journal."""
        for name in self.aside.names("pending/*.json"):
            self._make(json.loads(self.aside.read_text(f"pending/{name}")))

    def noted(self, marker: str) -> list[Move] | None:
        """Return the moves committed under ``marker``, or None if there is no such commit."""
        self.finish()
        name = f"notes/{marker}.json"
        return (
            json.loads(self.aside.read_text(name)) if self.aside.exists(name) else None
        )

    def leftovers(self) -> list[str]:
        """List the folders of replaced and orphaned files, safe to delete while no job runs."""
        self.finish()
        return [
            f"{self.aside.path}/{name}" for name in self.aside.names("{retired,staged}")
        ]

    def _make(self, moves: Sequence[Move]) -> None:
        for parent in {posixpath.dirname(target) for _, target in moves}:
            self.aside.create(parent)
        for source, target in moves:
            self._move(source, target)

    def _move(self, source: str, target: str) -> None:
        try:
            self.aside.move(source, target)
        except (OSError, Py4JJavaError):
            if not self.aside.exists(target):
                raise
            if self.aside.exists(source):
                self._resume(source, target)

    def _resume(self, source: str, target: str) -> None:
        """Resume a partial folder move. Object stores copy file by file and may stop midway."""
        for name in set(self.aside.names(f"{source}/*")) - set(
            self.aside.names(f"{target}/*")
        ):
            self.aside.move(f"{source}/{name}", f"{target}/{name}")
        if self.aside.exists(source):
            self._make([(source, f"retired/{uuid.uuid4().hex}")])
