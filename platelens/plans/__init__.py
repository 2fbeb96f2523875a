"""Query plan patterns that keep work evenly distributed when keys are heavily skewed."""
