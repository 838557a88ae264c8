"""Results that follow the extracts as they arrive."""
