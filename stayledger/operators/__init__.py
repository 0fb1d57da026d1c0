"""DataFrame transformations on listings and property records, shared by the jobs."""
