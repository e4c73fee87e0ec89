SELECT (row_number() OVER (ORDER BY ordinal_position))::INTEGER AS position, column_name AS feature,
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE', 'BOOLEAN')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric' ELSE 'categorical' END AS feature_type
FROM information_schema.columns
WHERE table_name = 'cohort_train' AND column_name NOT IN ('user_id', 'cohort_recharge_date', 'future_recharged')
