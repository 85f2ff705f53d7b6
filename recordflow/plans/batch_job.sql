-- uses: quality_report, batch_rules
SELECT bool_and(report.passed) AS passed,
    max(total_rows) AS rows_read,
    if(bool_and(report.passed), max(total_rows), 0) AS docs_indexed,
    coalesce(
        'Data quality check failed:' || string_agg(
            chr(10) || failing_rows || ' rows have ' || complaint || '.', '' ORDER BY rule_no
        ) FILTER (failing_rows > 0),
        'All data quality checks passed.'
    ) AS message
FROM quality_report AS report JOIN batch_rules USING (rule_no)
