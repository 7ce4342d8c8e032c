"""Human-readable alert text and the JSON body that carries it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the alert text, in print order, with the reading field each shows.
ALERT_LINES = (
    ("time", "timestamp"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("altitude", "altitude"),
    ("dangerousity", "dangerousity"),
)


def _shown(c: Column) -> Column:
    # Longs print as decimal integers; doubles as the shortest round-trip digits
    # (100.0, 1.0E-4, NaN); a missing value prints as null.
    return F.coalesce(c.cast("string"), F.lit("null"))


def alert_text() -> Column:
    """Six lines joined by line feeds: ``Alert`` then ``label: value`` lines."""
    parts = [F.lit("Alert")]
    for label, field in ALERT_LINES:
        parts.append(F.lit(f"\n{label}: "))
        parts.append(_shown(F.col(field)))
    return F.concat(*parts)


def payload(text: Column) -> Column:
    """Notification body: a JSON object whose only member ``content`` holds the text."""
    return F.to_json(F.struct(text.alias("content")))
