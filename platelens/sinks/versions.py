"""Atomic publishing to a directory through a commit log."""

import json
import re
import uuid

from pyspark.sql import SparkSession

from platelens.errors import CommitConflict
from platelens.filesystem import FileSystem

_SUBFOLDER_PATTERN = re.compile(r"[a-z]+-[0-9a-f]{12}")


class VersionedFolder:
    """A directory whose contents are defined by its latest commit record.

    A writer stages data in new subfolders and then adds ``_commits/<version>.json``. Readers use
    the latest record, so they always see a consistent snapshot, and an interrupted run leaves only
    an orphaned subfolder. This class never deletes anything; ``unused_paths`` lists candidates
    for cleanup.

    An instance is pinned to the version that it opened or last committed.

    Attributes:
        version: The number of commits so far.
        record: The latest commit record; empty before the first commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.version = self._newest_version()
        self.record = {}
        if self.version:
            self.record = json.loads(
                self.files.read_text(self._commit_path(self.version))
            )

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subfolder name for a write attempt."""
        return f"{prefix}-{uuid.uuid4().hex[:12]}"

    def path(self, subfolder: str) -> str:
        """Return the full path of a subfolder."""
        return f"{self.root}/{subfolder}"

    def current_path(self) -> str:
        """Return the full path of the subfolder last committed as ``current``."""
        if "current" not in self.record:
            raise FileNotFoundError(f"nothing has been published to {self.root}")
        return self.path(self.record["current"])

    def unused_paths(self) -> list[str]:
        """List the subfolders this version does not reference, including in-progress writes."""
        referenced = set(_SUBFOLDER_PATTERN.findall(json.dumps(self.record)))
        subfolders = filter(_SUBFOLDER_PATTERN.fullmatch, self.files.names(self.root))
        return [self.path(name) for name in subfolders if name not in referenced]

    def commit(self, **entries) -> None:
        """Commit the current record, updated with ``entries``, as the next version."""
        record = {**self.record, **entries}
        try:
            self.files.create_text(
                self._commit_path(self.version + 1), json.dumps(record)
            )
        except FileExistsError as error:
            raise CommitConflict(
                f"{self.root} has moved past version {self.version}"
            ) from error
        self.version += 1
        self.record = record

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest of the contiguous versions by exponential search, avoiding a listing."""
        latest, step = 0, 1
        while step:
            if self.files.exists(self._commit_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
