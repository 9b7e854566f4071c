"""Directory layout and versioning for a layer's batches.

    LAYER/batch_id=7                  the original version of batch 7
    LAYER/_revisions/0-batch=7        supersedes batch 7
    LAYER/_revisions/1-through=9      supersedes all batches up to and including 9

Folders published by earlier runs are never modified or deleted. A revision supersedes them with an atomic
rename, so readers see either the old rows or the new ones. Spark's built-in readers skip `_revisions`, so a
streaming read of the layer delivers each batch once, in its original version.
"""

import re
from typing import NamedTuple

from swipelake.folders import StagingFolder, Folder

BATCH_ID = "batch_id"

_BATCH_VERSION_PATTERN = re.compile(r"(\d+)-(batch|through)=(-?\d+)")


class _BatchVersion(NamedTuple):
    number: int
    is_rebuild: bool
    batch_id: int
    folder: Folder


class BatchStore:
    """Versioned batch storage in one folder. Assumes a single writer at a time."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own: dict[str, StagingFolder] = {}

    def current(self) -> dict[int, Folder]:
        """Map each batch ID to the folder with its current version, oldest batch first."""
        batches = self._originals()
        for revision in self._revisions():
            if revision.is_rebuild:
                batches = {
                    batch_id: folder
                    for batch_id, folder in batches.items()
                    if batch_id > revision.batch_id
                }
            batches[revision.batch_id] = revision.folder
        return dict(sorted(batches.items()))

    def expired(self, keep_batches: int | None) -> list[Folder]:
        """Return the folders that are superseded or fall outside the latest `keep_batches` batches."""
        retained_paths = {
            folder.path
            for folder in list(self.current().values())[-(keep_batches or 0) :]
        }
        all_folders = [
            *self._originals().values(),
            *(revision.folder for revision in self._revisions()),
        ]
        return [folder for folder in all_folders if folder.path not in retained_paths]

    def publish(self, batch_id: int, staging: StagingFolder) -> None:
        """Commit a completed staging folder as `batch_id`, superseding any earlier attempt."""
        if any(
            revision.is_rebuild and revision.batch_id >= batch_id
            for revision in self._revisions()
        ):
            # The layer was rebuilt between attempts, so it already contains these rows.
            staging.remove()
            return
        original = self._folder / f"{BATCH_ID}={batch_id}"
        self.remove_own([original])
        self._move(
            staging,
            self._next_revision("batch", batch_id) if original.exists() else original,
        )

    def replace_all(
        self, staging: StagingFolder, max_batch_id: int | None = None
    ) -> None:
        """Supersede all batches through `max_batch_id` (default: the latest) with a completed staging folder."""
        current_batches = self.current()
        max_batch_id = (
            max(current_batches, default=0) if max_batch_id is None else max_batch_id
        )
        if current_batches:
            self._move(staging, self._next_revision("through", max_batch_id))
        else:
            self.publish(max_batch_id, staging)

    def remove_own(self, folders: list[Folder]) -> None:
        """Delete the given folders, skipping any that this instance did not publish."""
        for folder in folders:
            if folder.path in self._own:
                self._own.pop(folder.path).remove()

    def _move(self, staging: StagingFolder, target: Folder) -> None:
        staging.move_to(target)
        self._own[target.path] = staging

    def _originals(self) -> dict[int, Folder]:
        return {
            batch_id: self._folder / f"{BATCH_ID}={batch_id}"
            for batch_id in self._folder.numbers(BATCH_ID)
        }

    def _revisions(self) -> list[_BatchVersion]:
        parent = self._folder / "_revisions"
        matches = filter(None, map(_BATCH_VERSION_PATTERN.fullmatch, parent.names()))
        return sorted(
            _BatchVersion(int(m[1]), m[2] == "through", int(m[3]), parent / m[0])
            for m in matches
        )

    def _next_revision(self, scope: str, batch_id: int) -> Folder:
        revision_number = (
            max((revision.number for revision in self._revisions()), default=-1) + 1
        )
        (self._folder / "_revisions").create()
        return self._folder / f"_revisions/{revision_number}-{scope}={batch_id}"
