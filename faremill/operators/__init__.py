"""DataFrame transformations that are independent of where each layer is stored."""
