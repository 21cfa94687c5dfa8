"""Column-level functions: id conformance, contact cleansers, phone numbers, keys and stamps."""
