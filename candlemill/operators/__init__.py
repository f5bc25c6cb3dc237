"""DataFrame transformations that process any number of series at once."""
