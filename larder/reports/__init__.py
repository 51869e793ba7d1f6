"""Star schema reports, computed without approximation from stored or derived core tables."""
