"""Tests for shard assignment and for the balance and stability of the slot lookup table."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import queries
from sensorlake.llm.sharding import (
    assign_shards,
    build_slot_assignments,
    iter_slot_preferences,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values


def test_assigns_slots_round_robin_by_shard_preference():
    preferences = {shard: list(iter_slot_preferences(shard, 13)) for shard in (2, 5, 9)}
    assert all(sorted(order) == list(range(13)) for order in preferences.values())
    shard_by_slot = {}
    for shard in ([2, 5, 9] * 5)[:13]:
        shard_by_slot[
            min(set(range(13)) - set(shard_by_slot), key=preferences[shard].index)
        ] = shard
    assert build_slot_assignments([9, 2, 5], 13) == [
        shard_by_slot[slot] for slot in range(13)
    ]


def test_assignments_are_balanced_and_stable_after_shard_removal():
    before = build_slot_assignments(range(100))
    after = build_slot_assignments(range(1, 100))
    assert set(Counter(before).values()) == {655, 656}
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), ([1, 1], 7), ([1], 9), (range(8), 7)]
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        build_slot_assignments(shards, slots)


def test_edge_case_rows_are_sharded_by_key_only(spark):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS, ids=[None, None, 7, 7, -1, 2**63 - 1, 0]
    )
    stale_df = with_conflicting_columns(docs).withColumns(
        {"slot": F.lit("old"), "Shard": F.lit("old")}
    )
    result = assign_shards(stale_df, range(5), slots=101).toArrow()
    assert_columns_preserved(result)
    doc_slots = values(docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(101))))
    shard_by_slot = build_slot_assignments(range(5), 101)
    assert values(result, "doc_id", "slot", "shard") == [
        (*row, shard_by_slot[row[1]]) for row in doc_slots
    ]
    assert assign_shards(make_documents_df(spark, []), [0]).isEmpty()


def test_shard_assignment_avoids_shuffles_and_python_execution(spark, fleet_dir):
    plan = get_physical_plan(queries.document_shards(spark, fleet_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\) Exchange|Python|Arrow|ExistingRDD", plan)


def test_written_shards_contain_all_documents(spark, fleet_dir, tmp_path):
    sharded_df = assign_shards(
        queries.read_table(spark, fleet_dir, "documents"), range(4)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert values(spark.read.parquet(str(tmp_path / "shards"))) == values(sharded_df)
    shard_sizes = [count for _, count in values(sharded_df.groupBy("shard").count())]
    stddev = (sum(shard_sizes) * 0.25 * 0.75) ** 0.5
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 4] * 4, abs=4 * stddev)
