-- members by the week of their first event, and how many of them are active in each later week
WITH e AS (
  SELECT x.user_id, CAST(date_trunc('week', x.ts) AS DATE) AS week
  FROM (SELECT * FROM watches UNION ALL SELECT * FROM bids) x LEFT JOIN listings l ON l.auction_id = x.auction_id
  WHERE x.ts IS NOT NULL AND (l.auction_id IS NULL OR x.ts >= l.created_at)
),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM e GROUP BY user_id),
n AS (SELECT cohort_week, COUNT(*) AS n_members FROM c GROUP BY cohort_week),
g AS (SELECT cohort_week, n_members, UNNEST(range(0, 1 + CAST(((SELECT MAX(week) FROM e) - cohort_week) // 7 AS BIGINT))) AS week_no FROM n),
a AS (SELECT cohort_week, (week - cohort_week) // 7 AS week_no, COUNT(DISTINCT user_id) AS n_active FROM e JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort_week, CAST(week_no AS INTEGER) AS week_no, n_members, COALESCE(n_active, 0) AS n_active,
  COALESCE(n_active, 0) / n_members AS share
FROM g LEFT JOIN a USING (cohort_week, week_no)
