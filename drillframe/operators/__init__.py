"""Generic, skew-tolerant DataFrame operators that never need all of a key's rows in one task."""
