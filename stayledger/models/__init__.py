"""Machine learning and statistical inference jobs, whose outputs are estimates."""
