"""DataFrame-to-DataFrame steps of the win-back analysis."""
