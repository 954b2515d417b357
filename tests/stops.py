"""Fault injection that interrupts a job while it commits one of its tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tillwatch.sources.folders import Folder


@pytest.fixture(scope="module")
def stopped_at() -> Iterator[Callable]:
    """Yield a context manager that injects and expects a failure just before or after a commit."""
    original_rename, failpoints = Folder.rename, {}

    def rename_with_failpoint(folder: Folder, child: str, new_name: str) -> None:
        target = Path(folder.path, new_name)
        if failpoints.get(target, True):
            original_rename(folder, child, new_name)
        if target in failpoints:
            raise InterruptedError("stopped by the test")

    @contextmanager
    def expect_failure(target: Path, committed: bool = False) -> Iterator[None]:
        failpoints[target] = committed
        with pytest.raises(Exception, match="stopped by the test"):
            yield
        del failpoints[target]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_with_failpoint)
        yield expect_failure
