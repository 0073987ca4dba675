"""Multi-step jobs that build and maintain a stored corpus. Each job is safe to rerun."""
