SELECT CAST(count(*) AS BIGINT) AS total_rows FROM $SQL(summary_months) s
