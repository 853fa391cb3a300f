WITH figures AS (
    SELECT unit_id, split_part(header, '_', 1) AS population, right(header, 4)::INT AS report_year,
           max(n) FILTER (split_part(header, '_', 2) = 'total') AS total,
           max(n) FILTER (split_part(header, '_', 2) = 'ft') AS ft,
           max(n) FILTER (split_part(header, '_', 2) = 'pt') AS pt
    FROM (SELECT unit_id, COLUMNS('_20..$') FROM institution_panel)
    UNPIVOT INCLUDE NULLS (n FOR header IN (COLUMNS('_20..$')))
    GROUP BY ALL
), series AS (
    SELECT population, unnest([2020, 2021, 2022, 2023, 2024]) AS report_year
    FROM (SELECT unnest(['employees', 'students', 'undergrad', 'graduate']) AS population)
)
SELECT population, report_year, coalesce(sum(total), 0)::BIGINT AS sum_total,
       coalesce(sum(ft), 0)::BIGINT AS sum_ft, coalesce(sum(pt), 0)::BIGINT AS sum_pt,
       count(unit_id) FILTER (total IS NULL OR ft IS NULL OR pt IS NULL) AS n_incomplete,
       count(*) FILTER (total <> ft + pt) AS n_mismatched
FROM series LEFT JOIN figures USING (population, report_year)
GROUP BY ALL
