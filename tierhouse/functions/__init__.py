"""Column-level rules: pure ``Column -> Column`` functions."""
