"""Fault injection to simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from shelfcast.storage.folder import HadoopFolder


@contextmanager
def stopped_before_saving(name: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a failure after the named table writes its files but before it commits them.

    The first `after` writes to that table succeed.
    """
    original_add_text = HadoopFolder.add_text
    attempts = count()

    def failing_add_text(folder: HadoopFolder, entry: str, text: str) -> None:
        if (
            folder.path.removesuffix("/_journal").endswith(f"/{name}")
            and next(attempts) >= after
        ):
            raise RuntimeError("stopped by the test")
        original_add_text(folder, entry, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFolder, "add_text", failing_add_text)
        yield
