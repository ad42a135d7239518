"""End-to-end reports and jobs over a folder of input tables."""
