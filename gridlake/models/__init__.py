"""MLlib models built on pre-race features, always using a chronological train/test split."""
