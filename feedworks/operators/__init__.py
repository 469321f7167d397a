"""DataFrame transformations that neither read configuration nor modify tables."""
