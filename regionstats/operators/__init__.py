"""DataFrame operators: cell tables, hierarchies, shares, ranking and history merges."""
