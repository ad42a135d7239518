"""DataFrame-in, DataFrame-out building blocks of the marts and jobs."""
