"""Domain-independent DataFrame operators that avoid sending all rows of a skewed key to a single task."""
