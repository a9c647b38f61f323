"""Writers for the saved text formats: counts, ranked lists, top-k, CSV, both indexes, reports."""
