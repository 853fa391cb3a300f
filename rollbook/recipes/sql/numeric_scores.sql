SELECT row_id, nullif(try_cast(score AS DOUBLE), 'NaN'::DOUBLE) AS score FROM applications
