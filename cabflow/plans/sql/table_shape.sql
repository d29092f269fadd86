SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(23 AS INTEGER) AS column_count FROM unified
