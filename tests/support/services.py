"""Stand-ins for the remote services. They keep their state in files, so tasks can share it."""

import fcntl
import json
import time
from dataclasses import dataclass
from pathlib import Path

from fieldlore.sources.tasks import pickle_module_by_value
from fieldlore.sources.transport import DELETE_CELL, BatchResult


@dataclass(frozen=True)
class RecordedTransport:
    """Answers from a dict of bytes by URL; every request is noted in the file ``log``."""

    answers: dict
    log: Path
    otherwise: bytes | None = None

    def __call__(self, url, body=None):
        with self.log.open("a") as lines:
            lines.write(f"{url}\n")
        if (answer := self.answers.get(url, self.otherwise)) is None:
            raise OSError("not found")
        return answer

    def requests(self):
        return self.log.read_text().splitlines()


@dataclass(frozen=True)
class FileTable:
    """A remote table keyed by ``columnid``: its first rows, and a file of the posted batches."""

    first_rows: list
    log: Path
    broken_pages: dict | None = None
    refused_keys: tuple = ()

    def batches(self):
        """Each posted batch's arrival time and rows."""
        lines = self.log.read_text().splitlines() if self.log.exists() else []
        return [json.loads(line) for line in lines]

    def rows(self):
        """The current rows by key, without their null cells."""
        rows = {}
        for row in self.first_rows + [
            row for _, batch in self.batches() for row in batch
        ]:
            merged = rows.pop(row["columnid"], {}) | row
            if not merged.pop(DELETE_CELL, False):
                rows[row["columnid"]] = {
                    name: v for name, v in merged.items() if v is not None
                }
        return rows

    def _matching(self, where):
        return [
            row
            for _, row in sorted(self.rows().items())
            if where.items() <= row.items()
        ]

    def count(self, where):
        return len(self._matching(where))

    def page(self, columns, where, order, limit, offset):
        if offset in (self.broken_pages or {}):
            return self.broken_pages[offset]
        rows = self._matching(where)[offset : offset + limit]
        return json.dumps(
            [{name: row[name] for name in columns if name in row} for row in rows]
        )

    def upsert(self, batch):
        sent = json.loads(batch)
        rows = [row for row in sent if row["columnid"] not in self.refused_keys]
        with self.log.open("a") as lines:
            fcntl.flock(lines, fcntl.LOCK_EX)
            created = len({row["columnid"] for row in rows} - set(self.rows()))
            lines.write(json.dumps([time.time(), rows]) + "\n")
        return BatchResult(created, len(rows) - created, len(sent) - len(rows))


pickle_module_by_value(__name__)
