-- uses: discrepancies
SELECT row_number() OVER (ORDER BY rule_no, ext_id) AS pos, rule_no, ext_id FROM discrepancies
