"""Multi-step jobs that write to the store and can be restarted after an interruption."""
