"""Predictive models for customers, orders and demand.

Each module trains on data before a cutoff, saves its model as warehouse tables under `learned/`, and scores from
those tables alone. Evaluation metrics for the holdout period are appended to `audit/model_quality`.
"""
