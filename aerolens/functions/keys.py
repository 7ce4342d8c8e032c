"""Value normalisation and delivery keys for readings.

Equal readings must compare equal wherever they are grouped, deduplicated or
keyed: -0.0 counts as 0.0 and every NaN is the same NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import DOUBLE_FIELDS, READING_FIELDS


def normalized(field: str) -> Column:
    """The field with -0.0 folded into 0.0 and NaN made canonical."""
    c = F.col(field)
    if field not in DOUBLE_FIELDS:
        return c
    return F.when(F.isnan(c), F.lit(float("nan"))).when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)


def normalized_reading() -> list[Column]:
    return [normalized(f).alias(f) for f in READING_FIELDS]


def canonical_text() -> Column:
    """One text per distinct reading: exact values joined by '|', '~' for null.

    Doubles print with round-trip digits, so two doubles share a text only when
    they are equal; '~' and '|' never occur in a printed number.
    """
    return F.concat_ws("|", *[F.coalesce(normalized(f).cast("string"), F.lit("~")) for f in READING_FIELDS])


def delivery_key() -> Column:
    """SHA-256 (hex) of the canonical text: equal readings, equal keys."""
    return F.sha2(canonical_text(), 256)
