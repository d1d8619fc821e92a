"""Atomic commits of a job's output.

An output folder contains one subfolder per version and a journal of the committed versions::

    CURRENT.json
    journal/00000001.json
    journal/00000002.json
    00000001-9f3c2a1b/late_flag_report/part-*.csv
    00000002-07d1e6aa/late_flag_report/part-*.csv

A version is committed once its journal entry exists. Partial output from an interrupted job has no entry
and is never read. An output folder supports only one writer at a time. ``CURRENT.json`` is for people and
tools without Spark: it is rewritten right after each commit with the relative path of every current output.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from hashlib import sha1
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from afterbill.storage.files import Folder
from afterbill.storage.scratch import new_shared_path


@dataclass(frozen=True)
class Version:
    """The names of the outputs written by one run or batch, with metadata (``notes``) for later runs."""

    number: int
    label: str | None
    root: str
    subfolder: str
    outputs: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def place(self, name: str) -> str:
        """Return the path of an output in this version, relative to the output folder."""
        return f"{self.subfolder}/{name}"

    def path(self, name: str) -> str:
        """Return the full path of an output in this version."""
        return f"{self.root}/{self.place(name)}"

    def add(self, name: str) -> str:
        """Register an output with this version and return the path to write it to."""
        self.outputs.append(name)
        return self.path(name)


class Journal:
    """The finished versions of an output folder. The default is a new one under ``spark.checkpoint.dir``.

    Opening it reads only the ``last`` entry, which names the newest version of every output.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_shared_path(spark)
        self._root = Folder(spark, self.folder)
        self._entries = Folder(spark, f"{self.folder}/journal")
        self.last, self._current = (
            self._read(count) if (count := self._count_entries()) else (None, {})
        )

    @property
    def count(self) -> int:
        """The number of committed versions."""
        return self.last.number if self.last else 0

    def has(self, label: str) -> bool:
        """Return whether a batch or run with this label has been committed."""
        claim = (
            self._root.read_text(_label_claim_path(label))
            if self._root.has(_label_claim_path(label))
            else ""
        )
        return (
            claim.isdigit()
            and int(claim) <= self.count
            and self.version(int(claim)).label == label
        )

    def version(self, number: int) -> Version:
        """Return a committed version by its 1-based number."""
        return self.last if number == self.count else self._read(number)[0]

    def newest(self, name: str) -> Version | None:
        """Return the latest version that contains the named output, or None if there is none."""
        return (
            self.version(self._current[name]["number"])
            if name in self._current
            else None
        )

    def current(self, name: str) -> str:
        """Return the path of the latest committed version of an output."""
        if name not in self._current:
            raise FileNotFoundError(f"{name} has not been published in {self.folder}")
        return f"{self.folder}/{self._current[name]['path']}"

    @contextmanager
    def new_version(self, label: str | None = None) -> Iterator[Version]:
        """Yield a new version to write outputs to, and commit them atomically if the block succeeds."""
        number = self.count + 1
        version = Version(number, label, self.folder, f"{number:08d}-{uuid4().hex[:8]}")
        yield version
        if label is not None and not self.has(label):
            # The claim file is only a pointer to a journal entry. It is valid once that entry is written with this label.
            self._root.write_text(_label_claim_path(label), str(number))
        current = self._current | {
            name: {"number": number, "path": version.place(name)}
            for name in version.outputs
        }
        entry = {
            "label": label,
            "subfolder": version.subfolder,
            "outputs": version.outputs,
            "notes": version.notes,
        }
        self._entries.create_text(
            _entry_filename(number), json.dumps(entry | {"current": current})
        )
        self.last, self._current = version, current
        self._root.write_text(
            "CURRENT.json",
            json.dumps(
                {name: info["path"] for name, info in current.items()}, indent=2
            ),
        )

    def _count_entries(self) -> int:
        """Count entries by exponential search to avoid a directory listing. Relies on consecutive numbering."""

        def is_missing(number: int) -> bool:
            return not self._entries.has(_entry_filename(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read(self, number: int) -> tuple[Version, dict[str, dict]]:
        entry = json.loads(self._entries.read_text(_entry_filename(number)))
        current = entry.pop("current")
        return Version(number, root=self.folder, **entry), current


def _entry_filename(number: int) -> str:
    return f"{number:08d}.json"


def _label_claim_path(label: str) -> str:
    return f"labels/{sha1(label.encode()).hexdigest()}"
