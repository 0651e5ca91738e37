"""Plans: how the layers are wired, published and run as jobs."""
