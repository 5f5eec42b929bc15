"""Sinks: versioned publishing with an atomic switch, fact loading and schema-drift checks."""
