"""Jobs that write their outputs, spec-driven runs and the named queries."""
