"""DataFrame-to-DataFrame operators of the road analytics jobs."""
