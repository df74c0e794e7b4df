"""Skew-resistant DataFrame transformations that never send all of a hot asset's rows to one task."""
