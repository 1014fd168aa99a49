"""DataFrame -> DataFrame operators: conforming, cleaning, enrichment and reports."""
