"""Command-line interface: ``python -m shoptrail <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.config import JobConfig
from shoptrail.registry import BATCH_JOBS, discover_named_queries, discover_stream_jobs
from shoptrail.session import build_session
from shoptrail.streaming.blacklist import ban_users, lift_bans
from shoptrail.streaming.replay import replay

logger = logging.getLogger("shoptrail")

_OVERRIDES = ("task_id", "params", "as_of", "keep_from", "run_once")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Shop and ad-click analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs and queries")

    def add_command(
        name: str, summary: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="NAME", help="see the list command"
            )
        sub.add_argument("--config", required=True, help="the TOML configuration file")
        return sub

    batch = add_command("batch", "run a batch job", list(BATCH_JOBS))
    batch.add_argument(
        "--task-id", help="complete an earlier run instead of starting a new one"
    )
    batch.add_argument(
        "--params", help="JSON report parameters, in place of the configured ones"
    )
    batch.add_argument(
        "--as-of", type=date.fromisoformat, help="the first day a model predicts"
    )
    batch.add_argument(
        "--keep-from", type=date.fromisoformat, help="the first day not to expire"
    )

    stream = add_command(
        "stream", "start or resume a streaming job", list(discover_stream_jobs())
    )
    stream.add_argument(
        "--once",
        dest="run_once",
        action="store_const",
        const=True,
        help="stop when up to date",
    )

    add_command(
        "replay", "run a streaming job over the archive", list(discover_stream_jobs())
    )
    add_command(
        "compact",
        "snapshot a streaming job's output tables",
        list(discover_stream_jobs()),
    )

    query = add_command(
        "query",
        "run a named query on the tables in data_dir",
        list(discover_named_queries()),
    )
    query.add_argument("--output", help="write all rows as Parquet to this new folder")

    for name, summary in (
        ("ban", "put users on the blacklist"),
        ("unban", "lift users' bans"),
    ):
        add_command(name, summary).add_argument("users", nargs="+", metavar="USER")
    return parser


def _print_catalog() -> None:
    groups = {
        "batch": BATCH_JOBS,
        "stream, replay": discover_stream_jobs(),
        "query": discover_named_queries(),
    }
    for title, entries in groups.items():
        print(f"{title}:")
        for name, entry in sorted(entries.items()):
            print(f"  {name:33}{inspect.getdoc(entry).splitlines()[0]}")


def _run_command(
    spark: SparkSession, config: JobConfig, args: argparse.Namespace
) -> DataFrame | None:
    """Run a command and return the DataFrame to display, if any."""
    match args.command:
        case "batch":
            logger.info("running %s as task %s", args.name, config.task_id)
            return BATCH_JOBS[args.name](spark, config)
        case "stream":
            discover_stream_jobs()[args.name](spark, config).run()
        case "compact":
            discover_stream_jobs()[args.name](spark, config).compact()
        case "replay":
            return replay(discover_stream_jobs()[args.name], spark, config)
        case "query" if args.output:
            discover_named_queries()[args.name](spark, config.data_dir).write.parquet(
                args.output
            )
        case "query":
            return discover_named_queries()[args.name](spark, config.data_dir)
        case "ban" | "unban":
            users = spark.createDataFrame(
                [(user,) for user in args.users], "user_id string"
            )
            update_blacklist = ban_users if args.command == "ban" else lift_bans
            update_blacklist(config.store(spark), users)
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, validating the arguments and configuration before starting Spark."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    overrides = {
        key: value for key in _OVERRIDES if (value := vars(args).get(key)) is not None
    }
    try:
        config = JobConfig.load(args.config, **overrides)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(
        f"shoptrail {vars(args).get('name', args.command)}", config.spark
    )
    result = _run_command(spark, config, args)
    if result is not None:
        result.show(truncate=60)
