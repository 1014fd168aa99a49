"""Jobs composed from the operators: cleanup, analysis, landing and incremental runs."""
