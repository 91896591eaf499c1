"""Column expressions for timestamps, JSON values, weather codes, exact rounding and geometry."""
