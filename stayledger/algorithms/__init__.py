"""General-purpose DataFrame algorithms that stay parallel under heavy key skew."""
