"""Core analytics, implemented as DataFrame-to-DataFrame transformations."""
