"""DataFrame-to-DataFrame operators: warehouse models, reports, checks and analyses."""
