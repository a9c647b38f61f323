"""DataFrame-to-DataFrame operators: tokens, counts, indexes, reports, estimates."""
