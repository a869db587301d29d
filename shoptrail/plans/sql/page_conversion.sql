SELECT *, concat(from_page, '-', to_page, ':', conversion_pct) AS report_line
FROM flow_conversion
