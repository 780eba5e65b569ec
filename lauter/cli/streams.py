"""Commands that run streaming jobs. A job resumes when restarted with the same ``--to``."""

from pyspark.sql.streaming import DataStreamWriter

from lauter.cli.settings import CommandRegistry, Settings
from lauter.schemas import RESPONSE_SCHEMA
from lauter.sources.tables import stream_files
from lauter.streaming import running
from lauter.streaming.records import ClosureAlerts, CurrentCounts, CurrentSilver
from lauter.streaming.responses import ContinuousLanding, SourceHealth
from lauter.streaming.snapshots import SnapshotFollower

commands = CommandRegistry()

RESPONSE_JOBS = {"landing": ContinuousLanding, "health": SourceHealth}
RECORD_JOBS = {
    "silver": CurrentSilver,
    "counts": CurrentCounts,
    "alerts": ClosureAlerts,
}


@commands.taking("bronze", "silver", "gold", "to", "every", "transliterate")
def follow(settings: Settings) -> None:
    """Refresh silver and gold whenever bronze publishes a newer snapshot."""
    bronze = settings.bronze()
    follower = SnapshotFollower(
        bronze, settings.silver(), settings.gold(), settings.folder("to")
    )
    _run_streaming_job(follower.job(bronze.notices()), settings)


@commands.taking("source", "to", "every", names=RESPONSE_JOBS)
def stream_responses(settings: Settings) -> None:
    """Ingest or monitor responses as they are appended to a Parquet log."""
    responses_df = stream_files(
        settings.spark, settings.folder("source"), RESPONSE_SCHEMA
    )
    processor = RESPONSE_JOBS[settings.options.name](
        settings.spark, settings.folder("to")
    )
    _run_streaming_job(processor.job(responses_df), settings)


@commands.taking("bronze", "to", "every", "buckets", names=RECORD_JOBS)
def stream_records(settings: Settings) -> None:
    """Update current rows, counts or closure alerts as records land in bronze."""
    bronze = settings.bronze()
    options = settings.options
    processor = RECORD_JOBS[options.name](
        bronze, settings.folder("to"), options.buckets
    )
    _run_streaming_job(processor.job_on_notices(bronze.notices()), settings)


def _run_streaming_job(writer: DataStreamWriter, settings: Settings) -> None:
    if settings.options.every:
        running.follow(
            settings.spark, writer, settings.options.every
        ).awaitTermination()
    else:
        running.process_available_input(settings.spark, writer)
