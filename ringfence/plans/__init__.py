"""End-to-end batch jobs that compose operators and write their results to the given folders."""
