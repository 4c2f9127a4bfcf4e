"""Probability of default (PD) models: training, cross-validation, serving and explainability."""
