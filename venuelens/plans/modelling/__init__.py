"""Feature engineering, training, evaluation and inference for review vote regression models."""
