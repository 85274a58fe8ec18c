"""End-to-end correction jobs and request handling."""
