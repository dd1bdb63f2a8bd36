"""The staged panel pipeline: raw exports -> v1 -> v2 -> v3 -> modelling table."""
