"""Reading and writing whole files in the shared work folder from inside Spark tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs


def open_store(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    if "://" not in folder and not folder.startswith("file:"):
        return pafs.LocalFileSystem(), folder.rstrip("/")
    filesystem, path = pafs.FileSystem.from_uri(folder)
    return filesystem, path.rstrip("/")


def new_file(folder: str, ending: str) -> tuple[pafs.FileSystem, str]:
    """The file system and an unused path in ``folder``, which is made if missing.

    Names are never reused, so a task that runs twice leaves two whole files;
    the table of results names the one that counts.
    """
    filesystem, path = open_store(folder)
    filesystem.create_dir(path, recursive=True)
    return filesystem, f"{path}/{uuid.uuid4().hex}{ending}"
