import pytest

from shoptrail.llm.pfair import pfair_order
from tests.compare import collect_sorted_rows


def build_reference_schedule(weights: list[int], num_slots: int) -> list[tuple]:
    total_weight = sum(weights)
    block_counts = [0] * len(weights)
    schedule = []
    for slot in range(num_slots):
        _, lane = min(
            (-(-(block_counts[lane] + 1) * total_weight // weight), lane)
            for lane, weight in enumerate(weights)
            if block_counts[lane] * total_weight // weight <= slot
        )
        schedule.append((slot, lane, block_counts[lane]))
        block_counts[lane] += 1
    return schedule


@pytest.mark.parametrize(
    "parts",
    [
        [5],
        [1, 1, 1],
        [23, 7, *[1] * 11],
        [977, 461, 89, 83, 31, 29, 17],
        [600, 399, 1],
        [10**13, 3 * 10**13 + 1, 1],
        [
            31_415_926_535_897,
            27_182_818_284_590,
            14_142_135_623_730,
            577_215_664_901,
            10**12,
        ],
    ],
)
def test_schedule_matches_sequential_reference_for_each_frame_size(spark, parts):
    for frame_slots in (1, 157):
        schedule_df = pfair_order(spark, parts, 5_000, frame_slots).select(
            "slot", "lane", "block"
        )
        assert sorted(collect_sorted_rows(schedule_df)) == build_reference_schedule(
            parts, 5_000
        )


def test_empty_weights_return_empty_schedule(spark):
    assert collect_sorted_rows(pfair_order(spark, [], 10)) == []
