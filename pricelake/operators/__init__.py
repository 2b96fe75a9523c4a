"""Pure DataFrame transforms, one module per domain."""
