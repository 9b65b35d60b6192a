"""Tests for joins that attach a small table to a corpus without shuffling the whole corpus."""

import pytest
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.llm.relational import with_membership
from tests.helpers import assert_same_rows, collect_tuples


@pytest.mark.parametrize("max_broadcast_rows", [1, 20, 1000])
def test_membership_is_exact_despite_bitmap_collisions(spark, max_broadcast_rows):
    ids = [*range(-200, 200), 3, 3, 4, None, 1 << 40]
    member_ids = [*range(-150, 900, 3), 3, None]
    df = create_local_frame(
        spark, [(key, str(key)) for key in ids], "key bigint, text string"
    )
    members_df = create_local_frame(spark, [(key,) for key in member_ids], "key int")
    result_df = with_membership(df, members_df, "key", "is_listed", max_broadcast_rows)
    assert_same_rows(
        collect_tuples(result_df),
        [(key, str(key), key is not None and key in member_ids) for key in ids],
    )


def test_rows_not_matching_bitmap_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(20_000, numPartitions=1)
    members_df = session.range(0, 20_000, 100)
    result_df = with_membership(
        df, members_df, "id", "is_listed", max_broadcast_rows=100
    )
    partition_counts = collect_tuples(
        result_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if("is_listed")
        )
    )
    assert max(row_count for _, row_count, _ in partition_counts) > 18_000
    assert sum(member_count for _, _, member_count in partition_counts) == 200
