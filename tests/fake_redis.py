"""A fake Redis client, backed by files so that all workers share its data."""

import fcntl
import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

from shoptrail.sources.redis_store import IDEMPOTENT_INCREMENT_SCRIPT


class FakeRedis:
    """Implements the commands ``RedisStore`` uses, with a directory per key and file per field."""

    def __init__(self, folder: str):
        self.folder = Path(folder)

    def _key(self, name: str) -> Path:
        key_dir = self.folder / hashlib.sha256(name.encode()).hexdigest()
        key_dir.mkdir(exist_ok=True)
        return key_dir

    def _field(self, name: str, field: str) -> Path:
        return self._key(name) / f"f{field.encode().hex()}"

    def pipeline(self, transaction: bool) -> "FakePipeline":
        return FakePipeline(self)

    def close(self) -> None:
        pass

    def hset(self, name: str, field: str, value: str) -> None:
        self._field(name, field).write_bytes(value.encode())

    def hdel(self, name: str, field: str) -> None:
        self._field(name, field).unlink(missing_ok=True)

    def hmget(self, name: str, fields: list[str]) -> list[str | None]:
        assert fields, "Redis refuses an empty list of fields"
        files = (self._field(name, field) for field in fields)
        return [file.read_bytes().decode() if file.exists() else None for file in files]

    def hscan_iter(self, name: str, count: int) -> Iterator[tuple[str, str]]:
        # Yield each entry twice, since a Redis scan may return duplicates.
        for file in [*self._key(name).iterdir()] * 2:
            yield bytes.fromhex(file.name[1:]).decode(), file.read_bytes().decode()

    def unlink(self, name: str) -> None:
        for file in self._key(name).iterdir():
            file.unlink()

    def eval(
        self, script: str, key_count: int, name: str, applied_key: str, *args
    ) -> None:
        """Emulate the idempotent increment script, holding a lock to serialize script calls."""
        assert (script, key_count) == (IDEMPOTENT_INCREMENT_SCRIPT, 2)
        with open(self.folder / "lock", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            for field, amount in zip(args[0::2], args[1::2]):
                if not self.smismember(applied_key, [f"{name} {field}"])[0]:
                    self.sadd(applied_key, f"{name} {field}")
                    match = re.fullmatch(
                        "[0-9]{1,15}", self.hmget(name, [field])[0] or ""
                    )
                    if (total := int(match[0] if match else 0) + amount) > 0:
                        self.hset(name, field, str(total))
                    else:
                        self.hdel(name, field)

    def sadd(self, name: str, *members: str) -> None:
        for member in members:
            self.hset(name, member, "")

    def srem(self, name: str, *members: str) -> None:
        for member in members:
            self.hdel(name, member)

    def smismember(self, name: str, members: list[str]) -> list[int]:
        return [int(value is not None) for value in self.hmget(name, members)]

    def sscan_iter(self, name: str, count: int) -> Iterator[str]:
        return (member for member, _ in self.hscan_iter(name, count))


class FakePipeline:
    """Buffers commands until ``execute`` is called."""

    def __init__(self, client: FakeRedis):
        self.client = client
        self.commands = []

    def __getattr__(self, command: str):
        return lambda *args: self.commands.append((command, args))

    def execute(self) -> None:
        for command, args in self.commands:
            getattr(self.client, command)(*args)
