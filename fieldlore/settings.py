"""Configuration shared by all jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from fieldlore.sources.store import Load
from fieldlore.sources.transport import Transport


@dataclass(frozen=True)
class Settings:
    """Job configuration, including the output location, source portal and logical run time.

    Attributes:
        output_dir: Folder for stored tables, reports and load records. Jobs that share it build
            on each other's results. If unset, a job writes to a new scratch folder.
        host: Host name of the data portal, used in dataset and attachment URLs.
        form_host: Host name of the service through which stewards upload workbooks.
        run_time: Logical time of the run. Jobs never write wall-clock time to a field, so reruns
            produce the same rows. A naive datetime is treated as UTC. The default is a fixed date
            for trial runs; scheduled runs pass their own, as the CLI does.
        transport: Transport for fetching documents and files from the live services. If unset,
            jobs use the responses recorded in ``api_documents`` and ``downloaded_files``.
        connections: Maximum number of tasks that may call a service concurrently. Defaults to one
            per shuffle partition.
        requests_per_second: Combined rate limit across those tasks.
        buckets: Number of buckets for the master, keyed by field id. Merging a patch then
            shuffles only the patch. Use at least the session's shuffle partition count, or 0 to
            disable bucketing. By default a job keeps the master's current bucketing, and the
            nightly run gives a large master one bucket per shuffle partition.
        max_deleted_share: Maximum fraction of the master's fields, from 0 to 1, that one run may
            delete; the job fails above this threshold. This guards against a truncated catalog
            scan, whose missing fields would be deleted along with their definitions.
        resumable: Whether a job restarted with the same output folder and run time skips the
            writes it already completed.
        check_load: Pre-commit hook, called with each write's load record once its files are
            complete but not yet visible. If it raises, the write is aborted and the job fails.
    """

    output_dir: str | None = None
    host: str = "data.example.org"
    form_host: str = "forms.example.org"
    run_time: datetime = datetime(2025, 3, 1, tzinfo=UTC)
    transport: Transport | None = None
    connections: int | None = None
    requests_per_second: float | None = None
    buckets: int | None = None
    max_deleted_share: float = 1.0
    resumable: bool = False
    check_load: Callable[[Load], None] | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.max_deleted_share <= 1:
            raise ValueError("max_deleted_share must lie between 0 and 1")
        aware_time = (
            self.run_time if self.run_time.tzinfo else self.run_time.replace(tzinfo=UTC)
        )
        object.__setattr__(self, "run_time", aware_time.astimezone(UTC))

    @property
    def limits(self) -> dict[str, float | None]:
        """The concurrency and rate limits, as keyword arguments for the connectors."""
        return {
            "connections": self.connections,
            "requests_per_second": self.requests_per_second,
        }

    @property
    def run_id(self) -> int:
        """The run time as ``yyyyMMddHHmmss``; a restarted run keeps its id."""
        return int(self.run_time.strftime("%Y%m%d%H%M%S"))


DEFAULTS = Settings()
