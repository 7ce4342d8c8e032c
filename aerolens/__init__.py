"""aerolens: Spark jobs for geolocated, risk-scored drone telemetry.

Readings arrive as JSON messages on a topic. The jobs archive them to a lake of
JSON Lines files, route high-risk readings (score above 0.9) to an alerts
topic, notify a receiver about each alert, and report alert counts in total,
by weekday, by hour and by altitude and source file. The same transforms run
on batch tables and on streams.
"""

from .schema import ALERT_THRESHOLD, MESSAGE, READING, READING_FIELDS

__all__ = ["ALERT_THRESHOLD", "MESSAGE", "READING", "READING_FIELDS"]
