-- The standing capture of every phone token (id, t, h, rf; nulls group
-- together): latest fetched_at, usable first, greatest body, status, then
-- content type. Usable also needs the media type application/json.
WITH marked AS (
  SELECT id, t, h, rf, status, content_type, body, fetched_at,
         (status IS NOT NULL AND status < 400 AND body IS NOT NULL AND content_type IS NOT NULL
          AND lower(trim(split_part(content_type, ';', 1), E' \t')) = 'application/json') AS usable
  FROM lookups
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY id, t, h, rf
      ORDER BY fetched_at DESC, usable DESC, body DESC NULLS LAST, status DESC NULLS LAST,
               content_type DESC NULLS LAST) AS rn
  FROM marked
)
SELECT id, t, h, rf, status, content_type, fetched_at, usable, CASE WHEN usable THEN body END AS body
FROM ranked WHERE rn = 1
