"""Column expressions shared by readers and operators."""
from edgeloom.functions.pairs import both_ends, canonical_pair

__all__ = [
    "both_ends",
    "canonical_pair",
]
