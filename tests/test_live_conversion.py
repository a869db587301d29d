"""Test per-batch read and shuffle volume of the live page conversion job on synthetic actions."""

from shoptrail.sources.schemas import ACTIONS
from shoptrail.streaming.shop import LivePageConversion
from tests.compare import collect_sorted_rows
from tests.tables import make_action, frame
from tests.test_stream_outputs import run_batch
from tests.workload import WorkloadMetrics, measured

NUM_SESSIONS = 2_000


def visit_in_all_sessions(
    job: LivePageConversion, pages_by_hour: dict[int, int]
) -> WorkloadMetrics:
    rows = [
        make_action(f"s{session_index}", page, f"2024-03-04 {hour}:00:00")
        for session_index in range(NUM_SESSIONS)
        for hour, page in pages_by_hour.items()
    ]
    job.config.action_feed(job.spark).publish(
        frame(job.spark, rows, ACTIONS).coalesce(1)
    )
    with measured(job.spark) as metrics:
        job.run()
    return metrics


def test_state_lookup_runs_once_and_is_skipped_in_first_batch(spark, configure):
    job = LivePageConversion(spark, configure())
    first_metrics = visit_in_all_sessions(job, {10: 1, 11: 2, 12: 4})
    second_metrics = visit_in_all_sessions(job, {11: 3})
    assert collect_sorted_rows(job.result()) == [
        (n, n + 1, NUM_SESSIONS, NUM_SESSIONS, 100) for n in (1, 2, 3)
    ]
    # Each of a session's three rows is shuffled as a page step, into its session part,
    # and as a part boundary.
    assert first_metrics.shuffled_rows < 11 * NUM_SESSIONS
    # Reads per session: the new row and its rewritten part twice, and the three stored parts once.
    assert second_metrics.read_rows < 8 * NUM_SESSIONS


def test_handles_duplicates_missing_session_ids_and_invalid_timestamps(
    spark, configure
):
    def make_page_view(session_id: str | None, page_id: int | None, hour: int) -> tuple:
        return make_action(session_id, page_id, f"2024-03-04 {hour}:00:00")

    job = LivePageConversion(spark, configure())
    run_batch(
        job, make_action("s", 1, None), make_action("s", 2, "2024-02-30 10:00:00")
    )
    assert collect_sorted_rows(job.result()) == []
    run_batch(
        job,
        make_page_view(None, 1, 10),
        make_page_view("s", 1, 10),
        make_page_view("s", 2, 12),
        make_page_view("t", 1, 10),
        make_page_view("t", 2, 12),
    )
    assert collect_sorted_rows(job.result()) == [(1, 2, 2, 3, 66)]
    run_batch(
        job,
        make_page_view("", 1, 10),
        make_page_view("", 2, 11),
        *[make_page_view("s", 1, 10)] * 2,
        make_page_view("t", None, 11),
    )
    assert collect_sorted_rows(job.result()) == [(1, 2, 1, 6, 16)]
