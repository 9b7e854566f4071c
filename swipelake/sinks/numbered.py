"""Atomically published numbered subfolders, used for table versions and topic segments."""

from collections.abc import Callable

from swipelake.folders import StagingFolder, Folder

VERSION = "version"


class NumberedFolders:
    """Manages the `label=N` subfolders of a folder. Assumes a single writer at a time.

    An instance only deletes or replaces subfolders that it published itself.
    """

    def __init__(self, folder: Folder, label: str):
        self.folder = folder
        self._label = label
        self._own: dict[int, StagingFolder] = {}

    def __getitem__(self, number: int) -> Folder:
        return self.folder / f"{self._label}={number}"

    def numbers(self) -> list[int]:
        return self.folder.numbers(self._label)

    def write(self, number: int, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a staging path, then publish its output under `number`."""
        with self.folder.drafting() as staging_dir:
            write_fn(staging_dir.path)
            self.publish(number, staging_dir)

    def write_next(self, write_fn: Callable[[str], None]) -> Folder:
        """Write under the next sequence number and return the new subfolder; see `write`."""
        number = max(self.numbers(), default=-1) + 1
        self.write(number, write_fn)
        return self[number]

    def publish(self, number: int, staging_dir: StagingFolder) -> None:
        """Publish a completed staging folder under `number`.

        A number is only reused by a retry with the same rows. The retry replaces output written by this run.
        Output from an earlier run is already complete, so it is kept and the retry is discarded.
        """
        if number in self._own:
            self._own.pop(number).remove()
        try:
            staging_dir.move_to(self[number])
        except FileExistsError:
            staging_dir.remove()
        else:
            self._own[number] = staging_dir

    def keep_newest(self, count: int) -> None:
        """Delete subfolders written by this run that are not among the `count` highest-numbered."""
        if retained := self.numbers()[-count:]:
            self.remove_before(retained[0])

    def remove_before(self, cutoff: int) -> None:
        """Delete subfolders written by this run that are numbered below `cutoff`."""
        for expired_number in sorted(number for number in self._own if number < cutoff):
            self._own.pop(expired_number).remove()
