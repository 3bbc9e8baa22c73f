"""Traffic analytics: congestion, bus bunching and delays."""
