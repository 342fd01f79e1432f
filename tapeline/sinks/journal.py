"""An append-only log of small, numbered JSON files that persists job state across batches and runs."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from tapeline.workspace import Folder

Entry = dict[str, Any]


class Journal:
    """A log of immutable entries, written atomically and numbered from 1.

    The latest entry is found by exponential search, which avoids a directory listing.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known = 0

    @staticmethod
    def _name(entry_number: int) -> str:
        return f"{entry_number:010d}.json"

    def _lacks(self, entry_number: int) -> bool:
        return not (self._folder / self._name(entry_number)).exists()

    def __len__(self) -> int:
        step = 1
        while not self._lacks(self._known + step):
            self._known, step = self._known + step, 2 * step
        self._known += bisect_left(
            range(self._known + 1, self._known + step), True, key=self._lacks
        )
        return self._known

    def read(self, entry_number: int) -> Entry:
        return json.loads(self._folder.read_text(self._name(entry_number)))

    def last(self) -> Entry | None:
        entry_number = len(self)
        return self.read(entry_number) if entry_number else None

    def add(self, entry: Entry) -> None:
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._folder.write_text(temp_name, json.dumps(entry))
        (self._folder / temp_name).rename(self._folder / self._name(len(self) + 1))
