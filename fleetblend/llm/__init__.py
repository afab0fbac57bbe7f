"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Unless documented otherwise, each operator takes a DataFrame with a ``text`` column and returns it with
result columns added, overwriting any columns of the same name. All other columns pass through, regardless
of their names or null values. Null text is treated as empty, texts are never truncated, duplicate rows
each get a result, and empty input produces empty output.
"""
