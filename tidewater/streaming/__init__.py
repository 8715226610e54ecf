"""Stream runners and stateful stream processors."""
