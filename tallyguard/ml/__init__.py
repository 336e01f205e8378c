"""Models built on MLlib: the fraud classifier and related analyses."""
