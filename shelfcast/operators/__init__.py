"""DataFrame transformations that process all stores at once and access no storage other than scratch space."""
