"""Sentiment classifiers and contrastive pair encoders."""
