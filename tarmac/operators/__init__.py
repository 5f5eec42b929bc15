"""Table operators: record rules, duplicate detection, staging, gates and marts."""
