"""DataFrame-in, DataFrame-out operators of the sync and its reports."""
