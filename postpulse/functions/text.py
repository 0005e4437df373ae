"""Small text and time helpers shared by the projections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.payload import double_seconds_to_timestamp

# Shown in place of a missing author or comment body.
DELETED = "Deleted"
# Titles shown in feeds are cut to this many code points, without an ellipsis.
TITLE_PREFIX_LENGTH = 50


def or_deleted(text: Column) -> Column:
    """The text, or ``Deleted`` when it is NULL or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(DELETED))


def author_name(author: Column) -> Column:
    """The author struct's name, or ``Deleted`` when the author or name is missing or empty."""
    return or_deleted(author.getField("name"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (DOUBLE) to a timestamp, to the microsecond; NULL stays NULL."""
    return double_seconds_to_timestamp(seconds)


def title_prefix(title: Column, length: int = TITLE_PREFIX_LENGTH) -> Column:
    """The first ``length`` Unicode code points; NULL stays NULL."""
    return F.substring(title, 1, length)
