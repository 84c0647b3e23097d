"""Table operators: linkage, merging, dimensions, quality reports and more."""
