"""Fixed parameters of the three chat metrics.

Durations are in milliseconds.  The lateness limit ("grace") of a window is
the time after its end during which late records may still update it; it is
24 hours minus the window size, so a record can update a window until a
record 24 hours newer than the window's start has arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

DAY_MS = 86_400_000

# Output topic names of the three metrics.
MESSAGE_RATE_TOPIC = "messages-per-60s"
GROUP_TRENDS_TOPIC = "groups-messages-per-10s"
ACTIVE_USERS_TOPIC = "active-users-10s"

# Labels of the two global metrics (group trends use the group name as label).
MESSAGE_LABEL = "message"
USER_LABEL = "user"

# Repeat memory of the active-users metric: a message is a repeat when the
# same sender has an earlier arrival within half of this either side.
REPEAT_DURATION_MS = 60_000

# Field names of the chat message payload, in their canonical order.
MESSAGE_FIELDS = ("sender", "content", "timestamp", "topics", "topic")


@dataclass(frozen=True)
class MetricSpec:
    """Window geometry and lateness limit of one metric."""

    topic: str
    size_ms: int
    hop_ms: int
    grace_ms: int

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.hop_ms <= 0:
            raise ValueError("window size and hop must be positive")
        if self.grace_ms < 0:
            raise ValueError("grace must not be negative")


MESSAGE_RATE = MetricSpec(MESSAGE_RATE_TOPIC, size_ms=60_000, hop_ms=10_000, grace_ms=DAY_MS - 60_000)
GROUP_TRENDS = MetricSpec(GROUP_TRENDS_TOPIC, size_ms=10_000, hop_ms=10_000, grace_ms=DAY_MS - 10_000)
ACTIVE_USERS = MetricSpec(ACTIVE_USERS_TOPIC, size_ms=60_000, hop_ms=10_000, grace_ms=DAY_MS - 60_000)
