-- The rows of the target namespace before a load.
-- uses: standard_keys
SELECT registry.* FROM registry JOIN standard_keys ON namespace_key = target_key
