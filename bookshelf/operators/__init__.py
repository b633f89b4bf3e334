"""DataFrame-to-DataFrame operators over the catalogue and its request log."""
