"""Jobs that read from input paths, run operators or learners, and write the results."""
