"""DataFrame operators: the diff (spec, alignment, status rules, deduplication),
snapshot selection and comparison, next states and run statistics."""
