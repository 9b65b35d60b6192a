"""DataFrame transformations: parsing, splitting, profiling and comparing."""
