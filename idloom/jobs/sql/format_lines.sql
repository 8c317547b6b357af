-- uses: discrepancies
SELECT rule_no, ext_id, rpad(ext_id, greatest(15, length(ext_id))::INT, ' ') || '  ' || rpad(reason, 75, ' ') AS line
FROM discrepancies
