-- Share of the fourteen checks that pass.
WITH c AS (SELECT status FROM null_checks UNION ALL SELECT status FROM duplicate_check
           UNION ALL SELECT status FROM price_consistency_check UNION ALL SELECT status FROM region_domain_check)
SELECT count(*) FILTER (WHERE status = 'PASS') AS checks_passed,
       count(*) FILTER (WHERE status <> 'PASS') AS checks_failed,
       100.0 * count(*) FILTER (WHERE status = 'PASS') / count(*) AS dq_score
FROM c
