"""Core analytics, implemented as DataFrame transformations that process all hotels at once."""
