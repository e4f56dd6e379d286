"""File operations for the sinks, on any Hadoop file system available to the session.

Only single files are assumed to appear atomically. Folders may change file by file, as on an object store.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

ATTEMPT = "attempt"

_PUBLISH_MARKER = "_published.json"


class Folder:
    """A path on a Hadoop file system. Exposes no delete operation."""

    def __init__(self, file_system: Any, path_class: Any, path: str):
        self._file_system = file_system
        self._path_class = path_class
        self.path = path

    @staticmethod
    def at(spark: SparkSession, path: str) -> "Folder":
        """Return the folder at ``path``, which need not exist yet."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return Folder(
            file_system, path_class, file_system.makeQualified(hadoop_path).toString()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._file_system, self._path_class, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def _location(self) -> Any:
        return self._path_class(self.path)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def move_to(self, target: "Folder") -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        destination = target._location
        if self._file_system.exists(destination):
            raise FileExistsError(target.path)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._location, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def merge_into(self, target: "Folder") -> None:
        """Move data files to the same relative paths under ``target``, skipping any that already exist.

        A subfolder missing from the target is moved with a single rename. Safe to retry if interrupted.
        """
        existing_names = set(target.names())
        for name in self.names():
            if name.startswith(("_", ".")):
                continue
            if name not in existing_names:
                (self / name).move_to(target / name)
            elif "=" in name:
                (self / name).merge_into(target / name)

    def write_json(self, document: dict) -> None:
        """Atomically write a small JSON file at this path. Raises `FileExistsError` if it already exists."""
        parent = Folder(
            self._file_system, self._path_class, self.path.rpartition("/")[0]
        )
        temp_file = parent.new_child("_writing-")
        try:
            stream = self._file_system.create(temp_file._location, False)
            try:
                stream.write(json.dumps(document).encode())
            finally:
                stream.close()
            temp_file.move_to(self)
        except BaseException:
            temp_file.remove()
            raise

    def read_json(self) -> dict:
        stream = self._file_system.open(self._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named child path owned by this process."""
        return OwnFolder(
            self._file_system,
            self._path_class,
            f"{self.path}/{prefix}{uuid.uuid4().hex}",
        )

    @contextmanager
    def publishing(self, **notes: Any) -> Iterator["Edition"]:
        """Yield a write attempt for this folder. Data is written in place and committed by a marker file on exit.

        The attempt is deleted if it fails or if another writer commits first.
        """
        attempt = Edition(self.new_child(f"{ATTEMPT}="), notes)
        try:
            yield attempt
            (self / _PUBLISH_MARKER).write_json(
                {ATTEMPT: attempt.folder.name, "notes": attempt.notes}
            )
        except BaseException:
            committed = self.published()
            if committed is None or committed.folder.name != attempt.folder.name:
                attempt.folder.remove()
            raise

    def is_published(self) -> bool:
        return (self / _PUBLISH_MARKER).exists()

    def published(self) -> "Edition | None":
        """Return the committed attempt, or None if nothing has been committed."""
        if not self.is_published():
            return None
        marker = (self / _PUBLISH_MARKER).read_json()
        return Edition(self / marker[ATTEMPT], marker["notes"])

    def attempts_besides(self, attempt: "Edition") -> list["Folder"]:
        """List the attempt folders other than ``attempt``, which crashed writers left behind."""
        return [
            self / name
            for name in self.names(f"{ATTEMPT}=")
            if name != attempt.folder.name
        ]


class OwnFolder(Folder):
    """A uniquely named folder created by this process, and therefore the only kind it may delete."""

    def __truediv__(self, name: str) -> "OwnFolder":
        return OwnFolder(self._file_system, self._path_class, f"{self.path}/{name}")

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


@dataclass(frozen=True)
class Edition:
    """A folder of data files and the metadata (``notes``) committed with them."""

    folder: Folder
    notes: dict
