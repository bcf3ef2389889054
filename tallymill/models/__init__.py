"""Data preparation, training and evaluation for an image classifier and a next-word model."""
