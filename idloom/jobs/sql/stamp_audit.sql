-- uses: link_records
SELECT ext_id, entity_key, created_by, modified_by, created_on, modified_on FROM link_records
