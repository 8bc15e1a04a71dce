"""Models fitted to task and load history."""
