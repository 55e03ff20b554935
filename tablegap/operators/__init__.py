"""DataFrame transformations that make up a table comparison."""
