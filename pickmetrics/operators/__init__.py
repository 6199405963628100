"""DataFrame transformations that implement the report's calculations."""
