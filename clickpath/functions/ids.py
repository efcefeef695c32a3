"""Id lists and missing-value helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_ids(col: Column | str) -> Column:
    """Comma list to an array of trimmed, non-empty text items, in order.

    Repeated items are kept; a null list stays null and a list holding only
    separators or blanks becomes an empty array.
    """
    items = F.transform(F.split(F.col(col) if isinstance(col, str) else col, ",", -1), lambda x: F.trim(x))
    return F.filter(items, lambda item: item != F.lit(""))


def is_present(col: Column | str) -> Column:
    """True when a text value is neither null nor blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.trim(c) != F.lit(""), F.lit(False))


def nullif_sentinel(col: Column | str, sentinel: int = -1) -> Column:
    """The log writes -1 for a missing id; turn it into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(sentinel))
