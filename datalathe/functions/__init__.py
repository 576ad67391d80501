"""Column-level functions: parsing, code and name normalisation, flags,
rule-based classes, formatting and seeded key hashes."""
