"""DataFrame-in, DataFrame-out operators over the work-tracking tables."""
