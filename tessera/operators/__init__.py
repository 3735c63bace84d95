"""DataFrame-in, DataFrame-out building blocks: cleaning, features, models, metrics, selection."""
