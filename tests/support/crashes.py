"""Fault injection: a warehouse that fails a job at a chosen table's commit."""

from larder.storage.table import Table
from larder.storage.warehouse import Warehouse


class Crash(Exception):
    """Simulates a crash of the process running a job."""


class CrashingWarehouse(Warehouse):
    """A handle on an existing warehouse that raises `Crash` just before or after committing a given table."""

    def __init__(self, warehouse: Warehouse, table: Table, after_commit: bool = False):
        super().__init__(warehouse.spark, warehouse.root)
        self._fatal_table = str(table)
        self._after_commit = after_commit

    def _commit(self, table: Table, *args) -> None:
        should_crash = str(table) == self._fatal_table
        if self._after_commit or not should_crash:
            super()._commit(table, *args)
        if should_crash:
            raise Crash(table.name)
