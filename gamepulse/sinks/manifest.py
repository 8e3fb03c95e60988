"""The list of current files of a serving folder, replaced in one step.

Each version of the list is a JSON file named by its number.  Readers follow
the highest number.  A writer creates the next number by renaming a finished
file, which fails if another writer was there first, so a version is either
complete or absent.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_FOLDER = "_manifest"

#: Local file systems check and rename in two steps; writers of one process take turns.
_TURN = threading.Lock()


class Manifest:
    """What the tables under ``base`` consist of."""

    def __init__(self, spark: SparkSession, base: str):
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()
        self._read_text = sc._jvm.org.apache.commons.io.IOUtils.toString
        self._folder = self._path(f"{base.rstrip('/')}/{_FOLDER}")
        self._files = self._folder.getFileSystem(self._conf)

    def _path(self, name: str):
        return self._hadoop.Path(name)

    def versions(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        if not self._files.exists(self._folder):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(self._folder))
        return sorted(int(n.removesuffix(".json")) for n in names if n[0].isdigit())

    def read(self, version: int | None = None) -> dict:
        """The contents of a version, by default the latest; empty before the first."""
        if version is None:
            version = max(self.versions(), default=0)
        if not version:
            return {"version": 0, "tables": {}, "files_read": {}}
        stream = self._files.open(self._path(f"{self._folder}/{version:012d}.json"))
        try:
            return json.loads(self._read_text(stream, "UTF-8"))
        finally:
            stream.close()

    def change(self, edit: Callable[[dict], None]) -> dict:
        """Apply ``edit`` to the latest contents and make the result the next version.

        If another writer publishes in between, ``edit`` runs again on what it left.
        """
        with _TURN:
            while True:
                contents = self.read()
                edit(contents)
                contents["version"] += 1
                if self._create(contents):
                    return contents

    def _create(self, contents: dict) -> bool:
        draft = self._path(f"{self._folder}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(contents, indent=1, sort_keys=True).encode()))
        stream.close()
        target = self._path(f"{self._folder}/{contents['version']:012d}.json")
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        context = self._hadoop.FileContext.getFileContext(self._folder.toUri(), self._conf)
        try:
            context.rename(self._files.makeQualified(draft), self._files.makeQualified(target), no_overwrite)
        except Py4JJavaError as err:
            self._files.delete(draft, False)
            if "FileAlreadyExistsException" in str(err.java_exception.toString()):
                return False
            raise
        return True
