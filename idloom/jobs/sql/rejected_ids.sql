-- uses: discrepancies
SELECT DISTINCT ext_id FROM discrepancies
