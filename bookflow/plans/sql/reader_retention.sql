-- Readers of each starting month who changed ratings so many months later.
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month FROM rating_updates),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS readers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, readers,
    count(*) AS active_readers, count(*) / readers AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
