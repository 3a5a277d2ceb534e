-- Silver with region names corrected by at most one typing error, compared without case, hyphens and extra blanks.
WITH valid AS (
    SELECT unnest(['North America', 'Europe', 'Asia Pacific', 'Latin America', 'Middle East', 'Africa']) AS name
), plain AS (
    SELECT region, trim(regexp_replace(lower(region), '[-\s\x0B\p{Z}]+', ' ', 'g')) AS t FROM (SELECT DISTINCT region FROM silver_orders)
), fixed AS (
    SELECT region, CASE t WHEN 'n. america' THEN 'North America' WHEN 'latam' THEN 'Latin America'
                   ELSE coalesce((SELECT min(name) FROM valid WHERE damerau_levenshtein(t, lower(name)) <= 1), 'Unknown Region') END AS name
    FROM plain
)
SELECT s.* REPLACE (name AS region), s.region AS given_region FROM silver_orders s JOIN fixed ON fixed.region = s.region
