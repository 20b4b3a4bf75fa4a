from lotlens.ml.splits import holdout_split
from tests.support import values


def test_holdout_split_depends_on_seed_not_partitioning(spark):
    def get_holdout_ids(num_partitions, seed):
        df = spark.range(0, 2000, 1, num_partitions).selectExpr(
            "id", "id < 1500 AS label"
        )
        return values(holdout_split(df, seed=seed).where("split = 'test'"), "id")

    holdout_ids = get_holdout_ids(1, 42)
    assert holdout_ids == get_holdout_ids(7, 42) != get_holdout_ids(1, 43)
    assert {row_id // 100 for row_id in holdout_ids} == set(range(20))
