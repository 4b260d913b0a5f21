"""Transforms from raw extracts to warehouse rows, one module per source. None performs I/O."""
