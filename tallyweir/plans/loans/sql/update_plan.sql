WITH RECURSIVE latest AS (
    SELECT media_type, max(year) AS latest_year
    FROM (SELECT unnest(['films', 'imprimes', 'cds']) AS media_type) LEFT JOIN loan_history USING (media_type)
    GROUP BY media_type
), offered AS (
    SELECT media_type, year, count(*) AS n FROM ${listed_years} GROUP BY ALL
), planned AS (
    SELECT o.* FROM offered o JOIN latest USING (media_type) WHERE year = coalesce(latest_year + 1, 2011)
    UNION ALL
    SELECT o.* FROM offered o JOIN planned p ON o.media_type = p.media_type AND o.year = p.year + 1
)
SELECT
    media_type, latest_year,
    coalesce(list(year ORDER BY year) FILTER (year IS NOT NULL), []) AS missing_years,
    coalesce(sum(n), 0)::BIGINT AS n_records
FROM latest LEFT JOIN planned USING (media_type)
GROUP BY media_type, latest_year
