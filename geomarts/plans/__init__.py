"""Batch plans that chain loaders, models and checks into warehouse jobs."""
