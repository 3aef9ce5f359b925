"""General-purpose DataFrame transformations that scale to tables and groups of any size."""
