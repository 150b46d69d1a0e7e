"""End-to-end jobs that read input, process it and write the results."""
