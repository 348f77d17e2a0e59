"""DataFrame-to-DataFrame operators of the usage and text jobs."""
