"""Fault injection for warehouse writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from starcellar.schemas import Table
from starcellar.sources.warehouse import Warehouse


@contextmanager
def dying_before_write_to(fatal: Table) -> Iterator[None]:
    """Inject a failure before any write to the ``fatal`` table and assert that the block triggers it."""

    def inject_failure(write):
        def write_or_fail(warehouse, table, *args):
            if table is fatal:
                raise RuntimeError("stopped by the test")
            return write(warehouse, table, *args)

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Warehouse, "append", inject_failure(Warehouse.append))
        patch.setattr(Warehouse, "replace", inject_failure(Warehouse.replace))
        yield
