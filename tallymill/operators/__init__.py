"""Core calculations, implemented as DataFrame transformations."""
