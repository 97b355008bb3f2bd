"""Output sinks: file exports, versioned output that a rerun replaces, and tables updated incrementally in batches."""
