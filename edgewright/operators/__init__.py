"""DataFrame transformations that build a graph from source tables and raw extracts."""
