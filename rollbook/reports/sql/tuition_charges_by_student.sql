WITH flags AS (
    SELECT item_type, regexp_extract(include_tuition, '[YN]') AS decision
    FROM item_maps
    WHERE regexp_full_match(include_tuition, '[\s\v\x85\p{Z}]*[YN][\s\v\x85\p{Z}]*')
    QUALIFY row_number() OVER (PARTITION BY item_type
                               ORDER BY origin = 'incoming' DESC, row_id DESC) = 1
)
SELECT student_id, aid_year,
       coalesce(sum(amount) FILTER (decision = 'Y'), 0)::DECIMAL(22, 2) AS included,
       coalesce(sum(amount) FILTER (decision = 'N'), 0)::DECIMAL(22, 2) AS excluded,
       coalesce(sum(amount) FILTER (decision IS NULL), 0)::DECIMAL(22, 2) AS unmapped
FROM aid_records LEFT JOIN flags USING (item_type)
WHERE origin = 'warehouse' AND student_id IS NOT NULL AND aid_year IS NOT NULL
GROUP BY ALL
