"""Fault injection to simulate a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyguard.sources import files


@contextmanager
def inject_load_failure(
    table_name: str, load_no: int, marked: bool = False
) -> Iterator[None]:
    """Inject and expect a failure after a load writes its rows, or after it commits if ``marked``."""
    original_publish = files.publish_note

    def publish_or_fail(spark, directory, name, note):
        should_fail = (
            directory.endswith(f"/{table_name}/_loads")
            and int(name.split("-")[0]) == load_no
        )
        if marked or not should_fail:
            original_publish(spark, directory, name, note)
        if should_fail:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_note", publish_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
