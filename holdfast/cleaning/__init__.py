"""Bronze-to-silver transformations: clean values, deduplicate events and link every row to its account."""
