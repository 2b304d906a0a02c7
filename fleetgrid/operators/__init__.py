"""DataFrame -> DataFrame operators of the coordination scheme."""
