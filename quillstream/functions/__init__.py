"""Column builders: pure ``Column -> Column`` functions used by every job."""
