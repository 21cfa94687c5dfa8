"""Operators: load ordering, deterministic ids, rule matching and entity resolution."""
