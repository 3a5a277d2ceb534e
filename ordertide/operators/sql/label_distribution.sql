-- Tickets per category and per priority value.
SELECT 'category' AS label_name, category AS label_value, count(*) AS ticket_count FROM support_tickets GROUP BY category
UNION ALL
SELECT 'priority', priority, count(*) FROM support_tickets GROUP BY priority
ORDER BY label_name, ticket_count DESC, label_value NULLS LAST
