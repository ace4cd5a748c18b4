"""Row and batch rules, staging merges, the star schema, reports and profiles."""
