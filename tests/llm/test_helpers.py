import random

from pyspark.sql.functions import spark_partition_id

from lotlens.llm.components import connected_components
from lotlens.llm.joins import salted_join
from lotlens.llm.tasks import BoundedCache
from lotlens.session import create_local_dataframe, materialize, setting_unless_given
from tests.support import values


def test_long_chain_with_shuffled_ids_forms_one_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges_df = create_local_dataframe(
        spark,
        [*zip(chain, chain[1:]), (200, 201), (201, 200), (300, 300)],
        "a bigint, b bigint",
    )
    expected = [*((node, 0) for node in range(1, 100)), (201, 200)]
    assert values(connected_components(edges_df), "node", "component") == expected


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 > 0, -1, id) AS key")
    key_counts_df = materialize(skewed_df.groupBy("key").count())
    with (
        setting_unless_given(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting_unless_given(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", False
        ),
    ):
        joined_df = salted_join(skewed_df, key_counts_df, "key", "count").select(
            spark_partition_id().alias("task")
        )
        partition_sizes = values(joined_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_cache_stays_bounded_and_adapts_to_new_keys():
    cache = BoundedCache(str.upper, capacity=2)
    assert [cache[key] for key in ("a", "x" * 100, "b", "c")] == [
        "A",
        "X" * 100,
        "B",
        "C",
    ] and list(cache) == ["a", "b"]
    assert all(cache["d"] == "D" for _ in range(50)) and list(cache) == ["d"]
