"""Base class for loads that write the same rows to multiple targets."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.sources.outbox import JournalEntry, Outbox
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)


class StagedLoad(ABC):
    """Stages new rows once, writes them to each target, and only then commits the load.

    Every step is idempotent. Rerunning an interrupted load resumes from the same snapshot.
    """

    subject: str

    def __init__(self, spark: SparkSession, state_folder: str):
        self._outbox = Outbox(spark, f"{state_folder}/outbox")

    @abstractmethod
    def stage(self) -> None:
        """Write a snapshot of the rows to be loaded to the outbox."""

    @abstractmethod
    def _conclude(self, entry: JournalEntry) -> None:
        """Update the load state after the rows have been written to all targets."""

    def report(self) -> int:
        """Log and return the number of rows pending delivery."""
        pending_count = sum(entry.notes["size"] for entry in self._outbox.unfinished())
        log.info("%d %s rows to write", pending_count, self.subject)
        return pending_count

    def deliver(self, target: Table) -> None:
        """Append the pending rows, unless they were already written to the target."""
        for entry in self._outbox.unfinished():
            target.append(self._outbox.rows(entry), entry.load)

    def finish(self) -> None:
        """Commit the pending snapshots. Call this only after writing to all targets."""
        for entry in self._outbox.unfinished():
            self._conclude(entry)
            self._outbox.finish(entry)

    def complete(self, targets: Sequence[Table]) -> int:
        """Report, deliver and commit the staged rows, and return the row count."""
        pending_count = self.report()
        for target in targets:
            self.deliver(target)
        self.finish()
        return pending_count
