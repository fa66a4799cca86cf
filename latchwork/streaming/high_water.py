"""Track the maximum value that a stage has seen as of each batch."""

from latchwork.streaming.job import StreamJob


class HighWaterMark:
    """A high-water mark stored with the job's checkpoints. Retried batches see the same value."""

    def __init__(self, job: StreamJob, name: str):
        self._job = job
        self._name = name

    def before(self, batch_id: int) -> int | None:
        """Return the maximum value across all earlier batches, or None if they had none."""
        return self._job.recall(f"{self._name}/{batch_id - 1}")

    def advance(self, batch_id: int, batch_max: int | None) -> int | None:
        """Record a batch's maximum and return the new mark. Must be called for every batch."""
        candidates = [
            mark for mark in (self.before(batch_id), batch_max) if mark is not None
        ]
        return self._job.decide_once(
            f"{self._name}/{batch_id}", lambda: max(candidates, default=None)
        )
