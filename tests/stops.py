"""Fault injection helpers that simulate an application crash mid-job and inspect the resulting warehouse state."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tallyhouse.storage.warehouse import TableVersion, Warehouse

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_at_commit(number: int, *, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the block's ``number``-th commit, or just after it if ``committed``."""
    original_commit = Warehouse.commit
    call_counter = count(1)

    def commit_with_failure(warehouse: Warehouse, *versions) -> None:
        should_fail = next(call_counter) >= number
        if committed or not should_fail:
            original_commit(warehouse, *versions)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Warehouse, "commit", commit_with_failure)
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from storage, as a new application would."""
    return Warehouse(
        warehouse.spark, warehouse.root, warehouse.file_format, warehouse.grain
    )


def count_rows_written_since(
    warehouse: Warehouse, previous_versions: dict[str, TableVersion]
) -> int:
    """Count the rows stored in files that are not part of ``previous_versions``."""
    previous_folders = [
        folder
        for version in previous_versions.values()
        for folders in version.parts.values()
        for folder in folders
    ]
    return sum(
        warehouse.load(version.without_folders(previous_folders)).count()
        for version in warehouse.tables.values()
    )
