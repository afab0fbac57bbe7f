"""DataFrame transformations. The farm is a grouping key; no operator loops over farms."""
