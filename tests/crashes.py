"""Fault injection helpers that crash a job at a chosen write."""

from contextlib import contextmanager
from unittest.mock import patch

from lapsewatch.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_when(should_crash):
    """Raise ``SimulatedCrash`` just before a write commits if ``should_crash`` returns True for its marker path."""

    def inject_crash(write_fn):
        def wrapper(folder, name, *args):
            if should_crash(f"{folder.path}/{name}"):
                raise SimulatedCrash(f"{folder.path}/{name}")
            write_fn(folder, name, *args)

        return wrapper

    with patch.multiple(
        Folder,
        touch=inject_crash(Folder.touch),
        write_json=inject_crash(Folder.write_json),
    ):
        yield


class FirstWriteCrashPolicy:
    """Trigger a crash on the first attempt to write each table or record."""

    def __init__(self):
        self.crashed_at = set()

    def __call__(self, path: str) -> bool:
        target = path.split("/_finished/")[0].split("/starts/")[0]
        is_first_write = target not in self.crashed_at
        self.crashed_at.add(target)
        return is_first_write


def run_with_injected_crashes(job) -> int:
    """Retry ``job`` until it succeeds, injecting one crash per write target. Return the number of crashes."""
    policy = FirstWriteCrashPolicy()
    with crash_when(policy):
        for _ in range(50):
            prior_crash_count = len(policy.crashed_at)
            try:
                job()
                return prior_crash_count
            except Exception:
                if len(policy.crashed_at) == prior_crash_count:
                    raise
    raise AssertionError(
        "the job never finishes, so its restarts do not pick up what was stored"
    )
