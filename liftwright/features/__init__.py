"""Per-client features derived from card data and purchase lines."""
