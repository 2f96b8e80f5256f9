"""The jobs of the lake, composed from the general operators."""
