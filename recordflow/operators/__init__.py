"""DataFrame operators: tokens and counts, typed records, lookup joins, sorts with positions,
versioned cells, and mergeable sketches."""
