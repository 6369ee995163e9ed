"""Predictive models. Each module has a job that writes its model, predictions and evaluation metrics."""
