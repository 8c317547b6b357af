-- uses: format_lines
WITH page AS (
    SELECT [repeat(' ', 26) || 'GEO Discrepancy Report',
            repeat(' ', 24) || '(2024-01-31 00:00:00)',
            '',
            rpad('EntrezGene ID', 17, ' ') || rpad('Discrepancy', 75, ' '),
            repeat('-', 15) || '  ' || repeat('-', 75)]
           || coalesce(list(line ORDER BY rule_no, ext_id), [])
           || ['', 'Number of discrepancies: ' || count(*)] AS lines
    FROM format_lines
)
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM page
