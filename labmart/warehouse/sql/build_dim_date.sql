SELECT DISTINCT strftime(report_date, '%Y%m%d')::INT AS date_key, report_date AS full_date,
       year(report_date)::SMALLINT AS year, quarter(report_date)::SMALLINT AS quarter,
       month(report_date)::SMALLINT AS month, monthname(report_date) AS month_name,
       weekofyear(report_date)::SMALLINT AS week, day(report_date)::SMALLINT AS day_of_month,
       isodow(report_date) >= 6 AS is_weekend
FROM analysis_reports
