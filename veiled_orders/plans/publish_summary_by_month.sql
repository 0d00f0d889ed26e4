SELECT purchase_month, count(*) AS summary_rows FROM $SQL(summary_months) s GROUP BY 1
