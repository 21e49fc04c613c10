"""Predictive models, trained and scored with Spark ML."""
