"""General DataFrame operators: projections, lookups, audits and statistics."""
