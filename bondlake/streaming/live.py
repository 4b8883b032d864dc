"""Streaming pipeline from the topics through Bronze to the published Silver, Gold and report."""

from pyspark.sql.streaming import StreamingQuery

from bondlake.plans.publishing import IncrementalLake
from bondlake.sources.topics import BATCH_MESSAGES, Topics
from bondlake.streaming.landing import land_topics


def run_lake(
    topics: Topics,
    layers: IncrementalLake,
    state_folder: str,
    *,
    batch_messages: int = BATCH_MESSAGES,
    redeliveries: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Land each batch of at most `batch_messages` in Bronze, then update the downstream layers.

    The layers read only from Bronze, so the result matches a full refresh. Bronze may be
    compacted while the stream is stopped, because merging its records is idempotent.
    """
    return land_topics(
        topics.read_stream(batch_messages),
        layers.lake.topic_roots(),
        f"{state_folder}/landing",
        redeliveries=redeliveries,
        columnar=topics.columnar,
        interval=interval,
        after_batch=layers.update,
    )
