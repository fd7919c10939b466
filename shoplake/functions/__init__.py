"""Column expressions for timestamps, JSON values, monetary amounts and threshold-based statuses."""
