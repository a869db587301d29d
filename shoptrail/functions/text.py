"""Column expressions for search keywords, composite keys and compact JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string with no match for this pattern is considered blank.
VISIBLE_CHARACTER_PATTERN = r"[^\x00-\x20]"


def is_not_blank(text: Column) -> Column:
    """Check whether text contains anything but spaces and control characters. False for null."""
    return F.coalesce(text.rlike(VISIBLE_CHARACTER_PATTERN), F.lit(False))


def normalize_keyword(text: Column | str) -> Column:
    """Trim and lowercase a search keyword and collapse repeated spaces; null if left empty."""
    collapsed = F.nullif(F.regexp_replace(F.trim(text), " {2,}", " "), F.lit(""))
    return F.lower(collapsed)


def compose_key(*parts: Column | str, separator: str = ":") -> Column:
    """Build a composite string key. For sinks only: jobs group by the underlying columns."""
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    return F.concat_ws(separator, *(column.cast("string") for column in columns))


def split_key(key: Column, num_parts: int) -> Column:
    """Split a colon-delimited key; null unless it has exactly ``num_parts`` parts, none empty."""
    well_formed = key.rlike(rf"\A[^:]++(?::[^:]++){{{num_parts - 1}}}\z")
    return F.when(well_formed, F.split(key, ":"))


def counts_json(entries: Column | str) -> Column:
    """Serialize an array of (key, count) structs, in order, as JSON such as ``{"4":2,"1":1}``."""
    return F.to_json(F.map_from_entries(entries))
