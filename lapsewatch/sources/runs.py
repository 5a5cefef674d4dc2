"""Per-run storage for stage outputs, fitted parameters and progress."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from lapsewatch.errors import AlreadyWrittenError, SetupError
from lapsewatch.sources import schemas
from lapsewatch.sources.files import Folder
from lapsewatch.sources.tables import Table


class RunFolder:
    """The persisted state needed to resume an interrupted run."""

    def __init__(self, parent: Folder, name: str, mode: str) -> None:
        self.name = name
        self.mode = mode
        self.folder = parent / name
        self.features = Table(
            self.folder / "features", schemas.CLIENT_FEATURES_SCHEMAS[mode]
        )
        self.set_aside = Table(
            self.folder / "set_aside", schemas.REJECTED_SCHEMAS[mode]
        )
        self.scaled = Table(self.folder / "scaled", schemas.SCALED_SCHEMAS[mode])
        self._starts = self.folder / "starts"
        self._stages = self.folder / "stages"

    def load(self, name: str) -> dict | None:
        """Load ``<name>.json``, or return None if the run has not saved it."""
        return self.folder.read_json(f"{name}.json")

    def save_once(self, name: str, compute: Callable[[], dict]) -> dict:
        """Load ``<name>.json``, computing and saving it first if it does not exist yet."""
        return self.folder.json_once(f"{name}.json", compute)

    def start(self, arguments: dict) -> None:
        """Record a new attempt. A restart must use the same arguments as the first attempt."""
        original_arguments = self.save_once("arguments", lambda: arguments)
        if original_arguments != arguments:
            raise SetupError(
                f"run {self.name} was started with {original_arguments} and cannot go on with {arguments}"
            )
        self._starts.touch(str(self.attempts() + 1))

    def attempts(self) -> int:
        return len(self._starts.names("[0-9]*"))

    def stage(self, name: str, action: Callable[[], object]) -> None:
        """Run a stage unless an earlier attempt completed it. An interrupted stage is rerun."""
        if self.finished_by(name) is None:
            # A stage writes its write-once dataset last. If that exists, only the completion marker is missing.
            with suppress(AlreadyWrittenError):
                action()
            self._stages.write_json(f"{name}.json", {"attempt": self.attempts()})

    def finished_by(self, stage: str) -> int | None:
        """Return the number of the attempt that completed a stage, or None if it is incomplete."""
        marker = self._stages.read_json(f"{stage}.json")
        return None if marker is None else marker["attempt"]
