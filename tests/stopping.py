"""Fault injection that fails a job after it writes data but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from keelgap.storage.files import Folder


@contextmanager
def stopped_at_write(nth: int) -> Iterator[None]:
    """Inject a failure at the ``nth`` commit across all tables and assert that the block raises it."""
    call_counter = count(1)
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) == nth:
            raise OSError("stopped by the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
