SELECT ext_id FROM gene_catalog
WHERE db = 'gene' AND organism = 'Mus musculus' AND list_contains(tags, 'gene_geoprofiles')
