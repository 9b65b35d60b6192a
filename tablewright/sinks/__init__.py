"""Data sinks: the landing area, warehouses, CSV extracts, bundles and the audit log."""
