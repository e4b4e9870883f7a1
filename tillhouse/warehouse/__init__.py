"""The warehouse model as pure DataFrame transformations, with no I/O."""
