"""Joins for fact tables with skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shoptrail.functions.names import named, unique_column_name
from shoptrail.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.shoptrail.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Salt keys that would fill half a partition and hold at least this share of rows (max 1,000 keys).
_HOT_KEY_SHARE = 0.001
_FILTER_VALUE_LIMIT = 1_000
_SLOT_BYTES = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is below ``spark.shoptrail.broadcastLimitBytes``."""
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] < limit


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    zero = F.lit(0).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        element_type = kind.elementType
        data_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
        )
    else:
        data_bytes = zero
    return F.coalesce(data_bytes, zero) + _SLOT_BYTES


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, avoiding skew from hot keys.

    The lookup is broadcast if its estimated size is small enough; otherwise the join is salted.
    The estimate evaluates the lookup an extra time, so it should be cheap or materialized.
    """
    if fits_broadcast(lookup):
        joined = facts.join(F.broadcast(lookup), key, how)
    else:
        joined = salted_join(facts, lookup, key, how)
    return joined.select(*map(named, dict.fromkeys(facts.columns + joined.columns)))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys across all partitions.

    Only the lookup rows of hot keys are replicated. The salt is derived from the fact row's input
    partition id, so exact duplicates are spread out too. Hot keys are detected by scanning
    ``facts``, or ``keys`` if a cheaper table has the same keys.
    """
    num_salts = shuffle_partitions(facts.sparkSession)
    key_hashes = (facts if keys is None else keys).select(
        F.xxhash64(key).alias("key_hash")
    )
    hot_hashes = key_hashes.freqItems(
        ["key_hash"], max(0.5 / num_salts, _HOT_KEY_SHARE)
    ).first()[0]
    is_hot = F.expr(
        f"xxhash64(`{key}`) IN ({', '.join(f'{h}L' for h in hot_hashes) or 'NULL'})"
    )
    salt_col = unique_column_name(facts, "salt")
    salted = facts.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup.withColumn(
        key, F.col(key).cast(facts.schema[key].dataType.simpleString())
    )
    replicated = replicated.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def build_isin_predicate(values: DataFrame) -> Column | None:
    """Build a null-safe ``isin`` predicate from a one-column table; ``None`` if too many values.

    Unlike a join, the predicate can be pushed down for file skipping and partition pruning.
    """
    column = F.col(*values.columns)
    distinct_values = [
        row[0] for row in values.distinct().take(_FILTER_VALUE_LIMIT + 1)
    ]
    if len(distinct_values) > _FILTER_VALUE_LIMIT:
        return None
    predicate = column.isin([value for value in distinct_values if value is not None])
    return predicate | column.isNull() if None in distinct_values else predicate


def filter_by_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Keep the rows that match a value in the single column of ``values``; null matches null."""
    predicate = build_isin_predicate(values)
    if predicate is not None:
        return rows.where(predicate)
    key = F.array(*values.columns).alias("_value")
    matched = lookup_join(
        rows.select("*", key), values.select(key), "_value", "left_semi"
    )
    return matched.drop("_value")
