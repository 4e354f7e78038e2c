"""Resumable pipeline stages that persist their results so a restarted run can skip them."""
