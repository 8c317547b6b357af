-- uses: link_records
SELECT row_number() OVER (ORDER BY ext_id) AS line_no,
       concat_ws(chr(9), row_key, ext_id, id_prefix, coalesce(id_number::VARCHAR, '\N'), namespace_key, entity_key,
                 entity_type_key, is_private, is_preferred, created_by, modified_by, created_on, modified_on) AS line
FROM link_records
