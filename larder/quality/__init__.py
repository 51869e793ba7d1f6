"""Data quality tests and audits. A test returns its violations, so an empty result is a pass."""
