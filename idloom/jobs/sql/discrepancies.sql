-- uses: unmatched_ids, ambiguous_ids, shared_entity_ids
SELECT 1 AS rule_no, ext_id, 'EntrezGene ID not associated with a marker' AS reason FROM unmatched_ids
UNION ALL
SELECT 2, ext_id, 'EntrezGene ID associated with multiple markers' FROM ambiguous_ids
UNION ALL
SELECT 3, ext_id, 'EntrezGene ID associated with a marker that has multiple EG associations' FROM shared_entity_ids
