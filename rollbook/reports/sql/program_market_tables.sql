WITH cells AS (
    SELECT unit_id, institution_name, unnest(program_cells, recursive := true) FROM institution_panel
), decoded AS (
    SELECT *,
           CASE WHEN header LIKE '%Exercise Physiology and Kinesiology%'
                    THEN 'Exercise Physiology and Kinesiology'
                WHEN header LIKE '%Exercise Science and Kinesiology%'
                    THEN 'Exercise Science and Kinesiology' END AS subject,
           CASE WHEN header LIKE '%major%' THEN 'degrees'
                WHEN header LIKE '%program%' THEN 'programs' END AS measure,
           try_cast(regexp_extract(header, '\(C([0-9]{4})', 1) AS INT) AS report_year,
           if(measure = 'degrees', '_A', 'DEP') AS marker,
           replace(substr(header, instr(header, marker) + length(marker)), '_RV', '')[2:-2] AS tail,
           if(measure = 'degrees', tail || ' ' || report_year,
              'Program Counts ' || array_to_string(regexp_extract_all(header, '\S+')[1:2], ' ')
              || ' ' || report_year || tail) AS label
    FROM cells
), kept AS (
    SELECT subject, measure, report_year, label, unit_id, institution_name, content AS amount
    FROM decoded
    WHERE subject IS NOT NULL AND measure IS NOT NULL AND report_year BETWEEN 2020 AND 2023
      AND contains(header, marker)
    QUALIFY sum(content) OVER (PARTITION BY subject, measure, report_year, label) <> 0
)
FROM kept
QUALIFY sum(amount) OVER (PARTITION BY subject, measure, report_year, unit_id) <> 0
UNION ALL
SELECT subject, measure, report_year, label, NULL, 'total', sum(amount)::BIGINT
FROM kept
GROUP BY subject, measure, report_year, label
