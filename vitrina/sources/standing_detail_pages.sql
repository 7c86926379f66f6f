-- The standing capture of every listing-page URL: latest fetched_at, then a
-- usable capture before a failed one, then the greatest body, then the
-- greatest status (nulls lowest).
WITH marked AS (
  SELECT url, status, body, fetched_at,
         (status IS NOT NULL AND status < 400 AND body IS NOT NULL) AS usable
  FROM detail_pages
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY url
      ORDER BY fetched_at DESC, usable DESC, body DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM marked
)
SELECT url, status, fetched_at, usable, CASE WHEN usable THEN body END AS body
FROM ranked WHERE rn = 1
