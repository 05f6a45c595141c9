"""DataFrame transformations that the jobs compose."""
