"""DataFrame operators of the order pipeline."""
