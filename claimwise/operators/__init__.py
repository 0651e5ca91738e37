"""DataFrame-to-DataFrame operators of every warehouse layer."""
