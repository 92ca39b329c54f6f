"""Text corpus preprocessing for language model training.

Each operator has its own module and takes and returns DataFrames; `queries` runs them on a dataset
directory. Nothing else in the library depends on this subpackage.
"""
