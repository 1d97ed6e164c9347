"""Stance models. Each returns one score per label and runs on the executors."""
