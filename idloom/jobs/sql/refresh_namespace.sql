-- uses: link_records
SELECT * FROM registry WHERE namespace_key NOT IN (SELECT namespace_key FROM link_records)
UNION ALL
SELECT * FROM link_records
