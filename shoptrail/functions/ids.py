"""Column expressions for ids and comma-separated id lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_ID = -1

# Matches one id in a comma-separated list: 1 to 18 digits, optionally padded with spaces.
ID_TOKEN_PATTERN = r"(?<![^,]) *+([0-9]{1,18}) *+(?![^,])"


def nullify_missing_id(column: Column | str) -> Column:
    """Replace the log's ``MISSING_ID`` sentinel with null."""
    return F.nullif(column, F.lit(MISSING_ID))


def id_list(text: Column | str) -> Column:
    """Parse comma-separated ids, preserving order and duplicates and dropping invalid tokens."""
    return F.regexp_extract_all(text, F.lit(ID_TOKEN_PATTERN), 1).cast("array<bigint>")


def has_bad_token(text: Column | str) -> Column:
    """Check whether a comma-separated list contains an invalid id. False for null."""
    token_count = F.regexp_count(text, F.lit(",")) + 1
    return F.coalesce(
        F.regexp_count(text, F.lit(ID_TOKEN_PATTERN)) < token_count, F.lit(False)
    )


def adjacent_pairs(pages: Column) -> Column:
    """Return a page array's distinct ``(from_page, to_page)`` transitions in first-seen order."""
    pair_count = F.greatest(F.array_size(pages) - 1, F.lit(0))
    return F.array_distinct(
        F.zip_with(
            F.slice(pages, 1, pair_count),
            F.slice(pages, 2, pair_count),
            lambda first, second: F.struct(
                first.alias("from_page"), second.alias("to_page")
            ),
        )
    )


def concat_ids(ids: Column, separator: str) -> Column:
    """Join an id array into a delimited string, such as ``1>2>3``."""
    return F.array_join(ids.cast("array<string>"), separator)
