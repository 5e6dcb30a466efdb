"""Fraud and risk signals for analysts. Like the reports, they do not modify the input dataset."""
