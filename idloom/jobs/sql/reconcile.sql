-- uses: link_records
SELECT * FROM link_records
