"""Training, evaluation and interpretation of virtual sensor models."""
