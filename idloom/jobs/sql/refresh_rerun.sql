-- uses: link_records
SELECT 1 AS run_no, row_key, ext_id, entity_key, created_on FROM link_records
UNION ALL
SELECT 2, row_key + count(*) OVER (), ext_id, entity_key, DATE '2024-02-07' FROM link_records
