-- Intervals during which each job's own stop marker existed.
WITH own AS (
    SELECT job, action, "at", control_id,
           lag(action) OVER (PARTITION BY job ORDER BY "at", control_id) = 'create' AS present_before
    FROM job_controls WHERE marker_path = '/control/stop/' || job
), marks AS (
    SELECT job, "at", control_id, 'start' AS kind FROM own WHERE action = 'create' AND NOT coalesce(present_before, false)
    UNION ALL
    SELECT job, "at", control_id, 'end' FROM own WHERE action = 'delete' AND coalesce(present_before, false)
), paired AS (
    SELECT *, lead(kind) OVER (PARTITION BY job ORDER BY "at", control_id) AS next_kind,
              lead("at") OVER (PARTITION BY job ORDER BY "at", control_id) AS next_at
    FROM marks
)
SELECT job, "at" AS present_from, CASE WHEN next_kind = 'end' THEN next_at END AS present_until FROM paired WHERE kind = 'start'
