"""DataFrame -> DataFrame operators of the layered flow."""
