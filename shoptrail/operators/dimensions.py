"""Enrich fact tables with attributes from the user and city dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shoptrail.functions.numbers import floor_to
from shoptrail.operators.joins import lookup_join

UNKNOWN = "unknown"
UNKNOWN_SEGMENT = {"gender": UNKNOWN, "age_band": -1}
SEGMENT_COLUMNS = tuple(UNKNOWN_SEGMENT)


def user_segments(users: DataFrame, id_type: DataType | str) -> DataFrame:
    """Return each user's ``gender`` and ten-year ``age_band``, null where unknown."""
    return users.select(
        F.col("user_id").cast(id_type),
        F.lower(F.nullif("gender", F.lit(""))).alias("gender"),
        F.when(F.col("age").between(1, 119), floor_to(F.col("age"), 10)).alias(
            "age_band"
        ),
    )


def with_segment(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``gender`` and ten-year ``age_band`` of each row's user.

    If ``user_id`` is a string in ``facts``, only the plain decimal form of an id matches.
    """
    segments = user_segments(users, facts.schema["user_id"].dataType)
    return lookup_join(facts, segments, "user_id", "left").fillna(UNKNOWN_SEGMENT)


def with_area(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the ``area`` of each row's city."""
    joined = lookup_join(facts, cities.select("city_id", "area"), "city_id", "left")
    return joined.fillna({"area": UNKNOWN})
