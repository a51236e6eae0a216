"""Row-level and keyed operators: cleaning, keys, dimension merges, fact measures, checks."""
