"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame

ACTIONS = "user_visit_action"
ADS_LOG = "ads_log"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
BLOCKED_USERS = "blocked_users"
COUNTERS = "counter_store"
CONDITIONS = "job_conditions"

COLUMNS = {
    ACTIONS: {
        "action_date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
    ADS_LOG: {"message_id": "bigint", "arrived_at": "timestamp", "log_line": "string"},
    USERS: {
        "user_id": "bigint",
        "username": "string",
        "full_name": "string",
        "age": "int",
        "professional": "string",
        "gender": "string",
    },
    PRODUCTS: {
        "product_id": "bigint",
        "product_name": "string",
        "extend_info": "string",
    },
    CITIES: {"city_id": "bigint", "city_name": "string", "area": "string"},
    BLOCKED_USERS: {"user_id": "string"},
    COUNTERS: {"hash_name": "string", "hash_field": "string", "hash_value": "string"},
    CONDITIONS: {"condition_id": "bigint", "params_json": "string"},
}

# Per table, maps current column names to the names used in older warehouses.
LEGACY_COLUMN_NAMES = {ACTIONS: {"action_date": "date"}, USERS: {"full_name": "name"}}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def ddl(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename legacy columns and select the declared columns of ``table`` in schema order.

    Raises ``SchemaMismatch`` if a column is missing or has the wrong data type.
    """
    for name, legacy_name in LEGACY_COLUMN_NAMES.get(table, {}).items():
        if name not in df.columns:
            df = df.withColumnRenamed(legacy_name, name)
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in COLUMNS[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
    return df.select(*COLUMNS[table])
