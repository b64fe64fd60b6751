"""DataFrame operators: changelog state, size-checked joins and matching."""
