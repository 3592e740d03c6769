"""Column expressions (JVM-side) and per-image pixel helpers used inside Arrow tasks."""
