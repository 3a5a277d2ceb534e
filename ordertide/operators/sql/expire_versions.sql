-- History rows still needed 168 hours before the newest commit.
WITH h AS (SELECT * FROM order_history_append),
     c AS (SELECT max(_committed_at) - INTERVAL 168 HOUR AS cutoff FROM h)
SELECT h.* EXCLUDE (rn) FROM (
    SELECT h.*, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC) AS rn
    FROM h, c WHERE h._committed_at <= c.cutoff) h
WHERE rn = 1
UNION ALL
SELECT h.* FROM h, c WHERE h._committed_at > c.cutoff
