"""DataFrame transformations. Each one processes all companies and months at once."""
