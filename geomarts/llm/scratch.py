"""Intermediate tables, under the name by which the operators of this package know them."""

from geomarts.scratch import BROADCAST_ROWS, CLEAN_UP, Scratch, small_side

__all__ = ["BROADCAST_ROWS", "CLEAN_UP", "Scratch", "small_side"]
