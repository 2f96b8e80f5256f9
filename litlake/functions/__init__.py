"""Column-level helpers: null handling, JSON events and geometry text."""
