"""Storage-independent DataFrame-to-DataFrame transformations."""
