"""Text corpus preparation for language model training.

Every operator takes and returns DataFrames; `queries` applies them to the standard tables. The rest
of the library does not depend on this package.
"""
