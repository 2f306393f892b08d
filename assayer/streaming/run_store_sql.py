"""DuckDB reference query that replays tracker calls in order to compute the final state of the run table."""

from assayer.plans.common_sql import CALLS
from assayer.plans.tracking_sql import IS_VALID_CREATE, IS_VALID_UPDATE

STREAM_TRACKING_STORE = f"""
WITH RECURSIVE {CALLS},
queue AS MATERIALIZED (
    SELECT run_id, called_at, new_run, run_update AS change, op = 'create_run' AS creates,
        row_number() OVER (PARTITION BY run_id ORDER BY called_at, call_id) AS turn
    FROM calls WHERE {IS_VALID_CREATE} OR {IS_VALID_UPDATE}
),
origins AS MATERIALIZED (
    SELECT run_id, model_name, training_status, training_start_time, training_end_time, training_duration_seconds,
        deployment_stage, deployed, updated_at, 0::BIGINT AS turn
    FROM model_runs
    UNION ALL
    SELECT run_id, new_run.model_name, 'started', called_at, NULL, NULL, NULL, false, called_at, turn
    FROM queue ANTI JOIN model_runs USING (run_id) WHERE creates QUALIFY turn = min(turn) OVER (PARTITION BY run_id)
),
states AS (
    SELECT * FROM origins
    UNION ALL
    SELECT s.run_id, model_name, if(creates, 'started', change.status), training_start_time,
        CASE WHEN creates THEN training_end_time WHEN change.status = 'completed' THEN called_at END,
        if(creates, training_duration_seconds, coalesce(change.duration_seconds, training_duration_seconds)),
        if(creates, deployment_stage, coalesce(change.stage, deployment_stage)),
        if(creates, deployed, coalesce(change.deployed, false)), called_at, q.turn
    FROM states s JOIN queue q ON q.run_id = s.run_id AND q.turn = s.turn + 1
)
SELECT DISTINCT ON (run_id) * EXCLUDE (turn) FROM states ORDER BY turn DESC"""
