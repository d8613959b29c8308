"""DataFrame transformations for analyzing meter readings and building units."""
