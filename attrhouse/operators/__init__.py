"""DataFrame transformations that are independent of the warehouse layer."""
