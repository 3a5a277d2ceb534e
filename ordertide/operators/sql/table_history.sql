-- The last ten versions of the history, newest first.
SELECT _version, max(_committed_at) AS _committed_at, count(*) AS row_count
FROM order_history_append GROUP BY _version ORDER BY _version DESC LIMIT 10
