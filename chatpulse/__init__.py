"""chatpulse: event-time chat metrics on Apache Spark.

The library turns a topic of JSON chat messages (or a table of decoded message
history) into three windowed metrics: message rate, per-group trends and
active users (starts of sender activity bursts).  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same logic serves batch backfills over history and Structured Streaming jobs
over a live topic.

Modules:

- ``chatpulse.sources``   reading raw topic records, message history and metric topics
- ``chatpulse.functions`` column-level helpers: JSON decode/encode, event time, record keys
- ``chatpulse.operators`` windowed counts, repeat flags, lateness, changelogs, compaction
- ``chatpulse.plans``     end-to-end jobs composed from the operators
- ``chatpulse.streaming`` continuous versions with checkpointed progress and state
"""

from chatpulse.config import MetricSpec, MESSAGE_RATE, GROUP_TRENDS, ACTIVE_USERS

__all__ = ["MetricSpec", "MESSAGE_RATE", "GROUP_TRENDS", "ACTIVE_USERS"]
