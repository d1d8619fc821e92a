"""Exactly-once processing of micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from afterbill.storage.files import Folder
from afterbill.storage.journal import Journal, Version
from afterbill.storage.scratch import scratch_scope
from afterbill.storage.tables import AppendOnlyTable

FILES_PER_BATCH = 1000


def process_available(
    stream: DataFrame,
    journal: Journal,
    process_batch: Callable[[DataFrame, Version], None],
    job: str,
) -> None:
    """Process all available micro-batches, committing each as one version of the journal's output folder.

    Spark replays the last batch after an interruption. A committed batch is skipped; an uncommitted one has
    no visible output and is reprocessed. ``job`` identifies the job and the settings its stored tables depend
    on, to prevent resuming a folder with different ones. Scratch folders are deleted after each batch.
    """
    checkpoint_dir = f"{journal.folder}/progress"
    if journal.last:
        if (prev_job := journal.last.notes.get("job")) != job:
            raise ValueError(
                f"{journal.folder} was written by {prev_job or 'a batch job'}, not by {job}"
            )
        if not Folder(journal.spark, checkpoint_dir).names():
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone, so new rows cannot be told from those already applied"
            )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not journal.has(label):
            with scratch_scope(), journal.new_version(label) as version:
                version.notes["job"] = job
                process_batch(batch, version)

    writer = stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_states(states: DataFrame, received_table: AppendOnlyTable) -> DataFrame:
    """Return the distinct state rows of a batch that are not already in ``received_table``.

    Duplicates are exact copies, including timestamps, so only stored rows within the batch's time range
    are read.
    """
    return states.distinct().join(
        received_table.around(states).select("id"), "id", "left_anti"
    )
