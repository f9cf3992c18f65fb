"""A journal of completed steps that lets an interrupted run resume."""

import json
from collections.abc import Callable, Iterable, Mapping
from hashlib import sha256
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docloom.operators.frames import fingerprint
from docloom.sources.store import Draft


class Journal:
    """Step checkpoints for one ``plan`` and one base version of a store.

    The plan must include everything the step results depend on. A run with a different plan, or after another commit,
    starts with an empty journal, so it never reuses stale results.
    """

    def __init__(self, draft: Draft, plan: Mapping[str, Any]):
        digest = sha256(
            json.dumps(plan, sort_keys=True, default=str).encode()
        ).hexdigest()
        self._folder = draft.root.child(f"journals/{draft.number:06d}-{digest[:16]}")
        self.resumed: list[str] = []

    def finished(self) -> set[str]:
        """Return the names of the completed steps."""
        return {entry.removesuffix(".json") for entry in self._folder.names("*.json")}

    def step[Result](self, name: str, compute: Callable[[], Result]) -> Result:
        """Run ``compute`` unless an earlier run completed this step, and return the result as read back from JSON.

        The entry is committed with a single rename after the step completes. Partial output from an interrupted step is
        therefore never referenced, and the step is simply rerun.
        """
        entry = f"{name}.json"
        if self._folder.has(entry):
            self.resumed.append(name)
        else:
            temp_path = f"pending-{uuid4().hex}"
            self._folder.write_json(temp_path, compute())
            self._folder.rename(temp_path, entry)
        return self._folder.read_json(entry)


def fingerprint_files(spark: SparkSession, tables: Iterable[DataFrame]) -> str:
    """Fingerprint the path, size and modification time of the tables' input files without opening them."""
    paths = sorted({path for table in tables for path in table.inputFiles()})
    files_df = spark.read.format("binaryFile").load([unquote(path) for path in paths])
    return "-".join(
        map(
            str,
            fingerprint(files_df.select("path", "length", "modificationTime")).first(),
        )
    )
