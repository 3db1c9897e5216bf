"""DataFrame-to-DataFrame transformations. None of them writes an output table."""
