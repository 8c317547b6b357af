"""DataFrame helpers and column expressions for IDs, bulk file lines and XML responses."""
