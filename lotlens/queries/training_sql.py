"""DuckDB reference SQL for the deterministic `training` queries."""

from lotlens.schemas import READINGS

# Detect NaN by casting to text, because DuckDB 2.0 can miss it with `isnan` on a Parquet column.
_IMPUTED_READINGS = ", ".join(
    f"if({name}::TEXT NOT LIKE '%nan', {name}, 0) AS {name}" for name in READINGS
)


def _standardize_sql(name: str) -> str:
    def train_stat_sql(aggregate: str) -> str:
        return f"{aggregate}({name}) FILTER (passed IS NOT NULL) OVER ()"

    scale = f"CASE WHEN {train_stat_sql('min')} < {train_stat_sql('max')} THEN {train_stat_sql('stddev_pop')} ELSE 1 END"
    return f"({name} - {train_stat_sql('avg')}) / {scale} AS z{name[1:]}"


_SCALED_SAMPLES = f"""
    SELECT sample_id, passed, {", ".join(map(_standardize_sql, READINGS))}
    FROM (SELECT sample_id, passed, {_IMPUTED_READINGS} FROM retest_samples)"""

STANDARD_SCALE = f"SELECT * EXCLUDE (passed), passed IS NOT NULL AS is_training FROM ({_SCALED_SAMPLES})"

# Brute-force search: cross join the unlabelled samples with the labelled samples.
NEAREST_NEIGHBORS = f"""
    WITH points AS MATERIALIZED (SELECT sample_id, passed, [{", ".join(f"z{name[1:]}" for name in READINGS)}] AS z
    FROM ({_SCALED_SAMPLES}))
    SELECT q.sample_id, t.sample_id AS neighbor_id, t.passed, list_distance(q.z, t.z) AS distance,
           row_number() OVER (PARTITION BY q.sample_id ORDER BY distance, neighbor_id) AS rank
    FROM points q, points t WHERE q.passed IS NULL AND t.passed IS NOT NULL QUALIFY rank <= 5"""

KNN_CLASSIFY = f"""
    SELECT sample_id, sum(weight * passed) / sum(weight) AS pass_probability,
           (pass_probability > 0.5)::INT AS predicted,
           arg_min(neighbor_id, rank) AS nearest_id, min(distance) AS nearest_distance
    FROM (SELECT *, CASE WHEN min(distance) OVER (PARTITION BY sample_id) = 0
                 THEN (distance = 0)::INT ELSE 1 / distance END AS weight
          FROM ({NEAREST_NEIGHBORS}))
    GROUP BY sample_id"""
