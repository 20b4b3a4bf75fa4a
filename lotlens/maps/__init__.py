"""Wafer maps and their spatial features.

Maps have two representations. *Bin maps* are built from dies: one per wafer and soft bin, covering the wafer's
bounding box, with a sparse list of `marked` cells. *Square maps* consist of a `side` and a dense array of `cells`.
Positions are unique within a map, so its size is bounded by the wafer, however often the wafer was probed.
"""
