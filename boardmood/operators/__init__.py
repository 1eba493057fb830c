"""DataFrame-to-DataFrame transformations. They never read the system clock or an input path."""
