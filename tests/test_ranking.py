import random
from itertools import accumulate

from rainledger.operators.ranking import (
    add_row_number,
    add_group_row_number,
    add_running_totals,
)
from rainledger.schemas import LONG, STRING, struct_of
from tests.support import disable_coalescing_and_broadcast, make_df

SCHEMA = struct_of(group=STRING, value=LONG, weight=LONG)
GROUP_SIZES = {"a": 3, "hot": 2000, "m": 1, "z": 150}


def make_shuffled_df(spark):
    records = [
        {"group": group, "value": n, "weight": n % 7}
        for group, size in GROUP_SIZES.items()
        for n in range(size)
    ]
    return make_df(spark, random.Random(1).sample(records, len(records)), SCHEMA)


def test_row_numbers_are_contiguous_across_partitions(spark):
    with disable_coalescing_and_broadcast(spark):
        numbered_df = add_row_number(make_shuffled_df(spark), ["group", "value"])
        group_numbered_rows = add_group_row_number(
            make_shuffled_df(spark), "group", ["value"]
        ).collect()
    assert numbered_df.rdd.getNumPartitions() > 4
    assert [row.position for row in sorted(numbered_df.collect())] == list(
        range(sum(GROUP_SIZES.values()))
    )
    assert len(group_numbered_rows) == sum(GROUP_SIZES.values())
    assert all(
        (row.position, row.group_size) == (row.value, GROUP_SIZES[row.group])
        for row in group_numbered_rows
    )


def test_running_totals_accumulate_across_partitions(spark):
    with disable_coalescing_and_broadcast(spark):
        rows = sorted(
            add_running_totals(
                make_shuffled_df(spark), "group", "value", ["weight"]
            ).collect()
        )
    for group, size in GROUP_SIZES.items():
        expected_totals = list(accumulate(n % 7 for n in range(size)))
        actual_totals = [
            (row.weight_so_far, row.weight_total) for row in rows if row.group == group
        ]
        assert actual_totals == [
            (total, expected_totals[-1]) for total in expected_totals
        ]


def test_group_row_number_handles_empty_input(spark):
    assert (
        add_group_row_number(make_df(spark, [], SCHEMA), "group", ["value"]).count()
        == 0
    )
