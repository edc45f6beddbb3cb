"""Stage-and-swap commit protocol for Parquet folders.

Overwriting in place loses rows if a job fails midway, and retrying an append creates duplicates.
Instead, Spark writes to a hidden staging folder, and a short commit step under a lock swaps the old
files for the new ones. The swap is recorded in the metadata first, so the next lock holder can
complete it if it is interrupted.

A process deletes only files that it wrote itself. Other replaced files are moved to ``_replaced``,
which is hidden from readers and which the folder's owner may empty at any time.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from stakeline.sources.folder import Folder

METADATA_FILE = "_notes.json"
REPLACED_FOLDER = "_replaced"
_LOCK_FILE = "_swap.lock"


@dataclass
class WriterMetadata:
    """Metadata used to coordinate writers. It is not required to read the data.

    Attributes:
        applied: the sequence number of each writer's latest commit.
        inboxes: the folders of subscribed streams, which receive a copy of every append.
        staged, replaced: the staging folder and the files to replace for an in-progress swap.
    """

    schema: str
    table_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    applied: dict[str, int] = field(default_factory=dict)
    inboxes: list[str] = field(default_factory=list)
    staged: str | None = None
    replaced: list[str] = field(default_factory=list)


class SwapFolder(Folder):
    """A Parquet folder that supports concurrent writers."""

    def prepare(self, schema: str) -> None:
        """Initialize the metadata file, unless another job has already created it."""
        with self.made().locked(_LOCK_FILE):
            if not self.exists(METADATA_FILE):
                self._save(WriterMetadata(schema))

    def notes(self) -> WriterMetadata:
        return WriterMetadata(**json.loads(self.read_text(METADATA_FILE)))

    @contextmanager
    def settled(self) -> Iterator[WriterMetadata]:
        """Hold the lock, complete any interrupted swap and yield the metadata."""
        with self.locked(_LOCK_FILE):
            metadata = self.notes()
            if metadata.staged:
                self._finish(metadata)
            yield metadata

    def swap(
        self, metadata: WriterMetadata, staging_dir: str, old_files: list[str]
    ) -> None:
        """Commit the file swap along with any changes to ``metadata``. Call inside ``settled``."""
        metadata.staged, metadata.replaced = staging_dir, old_files
        self._save(metadata)
        self._finish(metadata)

    def _finish(self, metadata: WriterMetadata) -> None:
        staging_dir = metadata.staged
        # Remove the old files first, so even readers without the lock never see duplicate rows.
        for name in metadata.replaced:
            if not self.discard(name) and self.exists(name):
                self.move(name, f"{REPLACED_FOLDER}/{name}")
        self._move_in(staging_dir, "")
        for inbox in (Folder(self._spark, path) for path in metadata.inboxes):
            if inbox.exists(staging_dir):
                inbox.move(staging_dir, staging_dir.lstrip("_"))
        metadata.staged, metadata.replaced = None, []
        self._save(metadata)
        self.discard(staging_dir)

    def _move_in(self, source: str, target: str) -> None:
        for child in self.children(source):
            source_path = f"{source}/{child}"
            target_path = posixpath.join(target, child)
            if self.exists(target_path):
                self._move_in(source_path, target_path)
            else:
                self.move(source_path, target_path)

    def _save(self, metadata: WriterMetadata) -> None:
        self.write_bytes(METADATA_FILE, json.dumps(asdict(metadata)).encode())
