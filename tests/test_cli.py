from datetime import datetime
from pathlib import Path

import pytest

from shoptrail import cli
from shoptrail.config import JobConfig
from shoptrail.registry import discover_named_queries
from shoptrail.sources.keyvalue import USER_AD_HASH
from shoptrail.sources.redis_store import RedisStore
from shoptrail.sources.results import JdbcResultStore
from shoptrail.sources.schemas import ACTIONS, ADS_LOG
from shoptrail.sources.topics import KafkaTopic
from tests.compare import collect_sorted_rows
from tests.tables import make_action, make_ad_message, write_tables


@pytest.fixture
def config_file(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    tables = {
        ACTIONS: [
            make_action("s", 1, f"2024-03-0{n} 10:00:00", click_category_id=n)
            for n in (4, 5)
        ],
        ADS_LOG: [
            make_ad_message(1, 0, "1 a c u 1"),
            make_ad_message(2, 0, "1 a c v 1"),
        ],
    }
    path = tmp_path / "job.toml"
    path.write_text(
        f"data_dir = '{write_tables(tmp_path, tables)}'\n"
        f"work_dir = '{tmp_path}/work'\n"
        "database = 'from_the_command_line'\n"
        "start_at = 'earliest'\n"
    )
    return str(path)


def test_batch_commands_load_warehouse_and_publish_report(spark, config_file):
    cli.main(["batch", "warehouse_load", "--config", config_file])
    options = ["--task-id", "night-1", "--params", '{"startDate": "2024-03-05"}']
    cli.main(["batch", "category_top10", "--config", config_file, *options])
    result_store = JobConfig.load(config_file).results(spark)
    assert collect_sorted_rows(result_store.read("category_top10", "night-1")) == [
        ("night-1", 5, 1, 0, 0)
    ]


def test_model_trains_only_on_data_before_as_of_date(spark, config_file, tmp_path):
    for as_of_date, expected_hours in (("1970-01-01", 0), ("1970-01-02", 24)):
        options = [
            "--config",
            config_file,
            "--as-of",
            as_of_date,
            "--task-id",
            as_of_date,
        ]
        cli.main(["batch", "ad_click_forecast", *options])
        forecast_df = spark.read.parquet(
            f"{tmp_path}/work/predictions/click_forecast/task_id={as_of_date}"
        )
        assert forecast_df.count() == expected_hours


def test_query_command_writes_output(spark, config_file, tmp_path):
    cli.main(
        [
            "query",
            "page_visit_counts",
            "--config",
            config_file,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, 2)]


def test_every_query_is_documented():
    catalog = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_named_queries() if f"| `{name}` |" not in catalog
    ] == []


def test_list_command_prints_jobs_and_queries(capsys):
    cli.main(["list"])
    words = set(capsys.readouterr().out.split())
    assert {"nightly_reports", "ad_blacklist", "page_dwell_time"} <= words


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [
        ("click_limt = 5", "unknown settings: click_limt"),
        ("click_limit = 0", "at least 1"),
        ("time_zone = 'Mars/Olympus'", "unknown time_zone"),
        ("task_id = '../elsewhere'", "task id"),
        ("""params = '{"endDate": "2024-02-30"}'""", "does not exist"),
    ],
)
def test_rejects_invalid_config(config_file, capsys, setting, complaint):
    Path(config_file).write_text(Path(config_file).read_text() + setting)
    with pytest.raises(SystemExit):
        cli.main(["batch", "category_top10", "--config", config_file])
    assert complaint in capsys.readouterr().err


def test_loads_example_config(spark, monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv("REPORTS_PASSWORD", "not-a-secret")
    config = JobConfig.load(str(Path(__file__).parents[1] / "config.example.toml"))
    assert config.jdbc["password"] == "not-a-secret" and "not-a-secret" not in repr(
        config
    )
    assert config.params.end_before == datetime(2024, 3, 31)
    connectors = config.results(spark), config.store(spark), config.ad_topic(spark)
    assert tuple(map(type, connectors)) == (JdbcResultStore, RedisStore, KafkaTopic)
