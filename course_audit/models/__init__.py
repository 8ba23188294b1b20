"""Predictive models and forecasts for planning the next audit."""
