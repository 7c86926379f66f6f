-- The standing index capture of each of the first 10 planned pages
-- (offset = 4 * page_no), left-joined to the plan.
WITH plan AS (
  SELECT range AS page_no, range * 4 AS start FROM range(10)
), marked AS (
  SELECT start, status, body, fetched_at,
         (status IS NOT NULL AND status < 400 AND body IS NOT NULL) AS usable
  FROM index_pages
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY start
      ORDER BY fetched_at DESC, usable DESC, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM marked
)
SELECT plan.page_no, plan.start, ranked.status, ranked.fetched_at,
       coalesce(ranked.usable, false) AS usable,
       CASE WHEN ranked.usable THEN ranked.body END AS body
FROM plan LEFT JOIN ranked ON ranked.start = plan.start AND ranked.rn = 1
