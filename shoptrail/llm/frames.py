"""Small DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.names import unique_column_name

_HASH_RANGE = 1 << 53


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.select("*", struct_col.alias(temp_name))
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def digest(*cols: Column | str) -> Column:
    """Hash ``cols`` into a compact 128-bit key for joining and grouping on long values."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def draw(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(_HASH_RANGE)) / _HASH_RANGE


def assign_shard(key: Column | str, n_shards: Column) -> Column:
    """Hash ``key`` to a shard id from 0 to ``n_shards - 1``."""
    return F.pmod(F.xxhash64(key), n_shards)


def all_shard_ids(n_shards: Column) -> Column:
    """Return an array of the shard ids from 0 to ``n_shards - 1``."""
    return F.sequence(F.lit(0).cast("bigint"), n_shards - 1)
