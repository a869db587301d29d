"""Key-value store backed by Redis 6.2 or later.

Executors connect to Redis directly, with one connection per task and one round trip per page of
keys. They need this package and the ``redis`` client installed.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import chain, islice
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import materialize
from shoptrail.sources.keyvalue import APPLIED_KEY

PAGE_SIZE = 1_000

# Runs atomically on the server. KEYS are the hash and the set of fields that the batch has already
# incremented; ARGV alternates fields and amounts.
IDEMPOTENT_INCREMENT_SCRIPT = """
for i = 1, #ARGV, 2 do
    if redis.call('SADD', KEYS[2], KEYS[1] .. ' ' .. ARGV[i]) == 1 then
        local held = redis.call('HGET', KEYS[1], ARGV[i]) or ''
        local count = #held <= 15 and string.match(held, '^%d+$') and tonumber(held) or 0
        local total = count + tonumber(ARGV[i + 1])
        if total > 0 then
            redis.call('HSET', KEYS[1], ARGV[i], string.format('%.0f', total))
        else
            redis.call('HDEL', KEYS[1], ARGV[i])
        end
    end
end
"""

_ENTRY_SCHEMA = "hash_field string, hash_value string"
_MEMBER_SCHEMA = "user_id string"

Exchange = Callable[[Any, pd.DataFrame], Iterable[pd.DataFrame] | None]


def _create_client(url: str) -> Any:
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "a Redis store needs the 'redis' package on every executor"
        ) from error
    return redis.Redis.from_url(url, decode_responses=True)


def _paginate(items: Iterable, columns: list[str]) -> Iterator[pd.DataFrame]:
    iterator = iter(items)
    while page := list(islice(iterator, PAGE_SIZE)):
        yield pd.DataFrame(page, columns=columns)


class RedisStore:
    """A Redis-backed key-value store.

    ``client_factory`` is called in each task and must return a client that decodes responses to
    strings.

    Redis scans a hash or set with a single cursor, so a read without ``among`` runs once, in one
    task, and is materialized to the shared folder. A streaming batch looks up only its own keys.
    """

    def __init__(self, spark: SparkSession, client_factory: Callable[[], Any]):
        self.spark = spark
        self.connect = client_factory

    @classmethod
    def from_url(cls, spark: SparkSession, url: str) -> "RedisStore":
        """Create a store from a ``redis://host:port/db`` URL."""
        return cls(spark, partial(_create_client, url))

    def put(self, entries_df: DataFrame) -> None:
        def write_page(client: Any, page: pd.DataFrame) -> None:
            pipeline = client.pipeline(transaction=False)
            for hash_name, field, value in page.itertuples(index=False):
                if pd.isna(value):
                    pipeline.hdel(hash_name, field)
                else:
                    pipeline.hset(hash_name, field, value)
            pipeline.execute()

        self._write(
            entries_df.select("hash_name", "hash_field", "hash_value"), write_page
        )

    def add(self, increments_df: DataFrame, writer_id: str, batch_id: int) -> None:
        def apply_increments(client: Any, page: pd.DataFrame) -> None:
            for hash_name, group in page.groupby("hash_name"):
                script_args = chain.from_iterable(
                    zip(group["hash_field"], group["added"].tolist())
                )
                client.eval(
                    IDEMPOTENT_INCREMENT_SCRIPT,
                    2,
                    hash_name,
                    f"{APPLIED_KEY}:{writer_id}:{batch_id}",
                    *script_args,
                )

        field_totals_df = increments_df.groupBy("hash_name", "hash_field").agg(
            F.sum("added").alias("added")
        )
        self._write(field_totals_df, apply_increments)
        with closing(self.connect()) as client:
            # The previous batch can no longer be replayed, so delete its set of applied increments.
            client.unlink(f"{APPLIED_KEY}:{writer_id}:{batch_id - 1}")

    def entries(self, hash_name: str, among: DataFrame | None = None) -> DataFrame:
        def scan_hash(client: Any, _: pd.DataFrame) -> Iterator[pd.DataFrame]:
            hash_entries = client.hscan_iter(hash_name, count=PAGE_SIZE)
            return _paginate(hash_entries, ["hash_field", "hash_value"])

        def look_up_fields(client: Any, page: pd.DataFrame) -> Iterator[pd.DataFrame]:
            values = client.hmget(hash_name, page["hash_field"].tolist())
            yield page.assign(hash_value=values).dropna()

        if among is None:
            scanned_df = self._exchange(self._one_task(), scan_hash, _ENTRY_SCHEMA)
            return materialize(scanned_df.dropDuplicates(["hash_field"]))
        return self._exchange(
            among.select("hash_field").distinct(), look_up_fields, _ENTRY_SCHEMA
        )

    def add_members(self, set_name: str, users_df: DataFrame) -> None:
        def add_to_set(client: Any, page: pd.DataFrame) -> None:
            client.sadd(set_name, *page["user_id"])

        self._write(users_df.select("user_id"), add_to_set)

    def remove_members(self, set_name: str, users_df: DataFrame) -> None:
        def remove_from_set(client: Any, page: pd.DataFrame) -> None:
            client.srem(set_name, *page["user_id"])

        self._write(users_df.select("user_id"), remove_from_set)

    def members(self, set_name: str, among: DataFrame | None = None) -> DataFrame:
        def scan_set(client: Any, _: pd.DataFrame) -> Iterator[pd.DataFrame]:
            return _paginate(client.sscan_iter(set_name, count=PAGE_SIZE), ["user_id"])

        def filter_members(client: Any, page: pd.DataFrame) -> Iterator[pd.DataFrame]:
            membership_flags = client.smismember(set_name, page["user_id"].tolist())
            yield page[[bool(is_member) for is_member in membership_flags]]

        if among is None:
            return materialize(
                self._exchange(self._one_task(), scan_set, _MEMBER_SCHEMA).distinct()
            )
        return self._exchange(
            among.select("user_id").distinct(), filter_members, _MEMBER_SCHEMA
        )

    def _one_task(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1)

    def _write(self, df: DataFrame, page_handler: Exchange) -> None:
        self._exchange(df, page_handler, "sent boolean").write.format("noop").mode(
            "append"
        ).save()

    def _exchange(
        self, df: DataFrame, page_handler: Exchange, schema: str
    ) -> DataFrame:
        client_factory = self.connect

        def process_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            with closing(client_factory()) as client:
                for pdf in batches:
                    for start in range(0, len(pdf), PAGE_SIZE):
                        yield from page_handler(
                            client, pdf.iloc[start : start + PAGE_SIZE]
                        ) or ()

        return df.mapInPandas(process_partition, schema)
