"""Skew-tolerant DataFrame transformations that stay parallel in the presence of hot keys.

These are domain-agnostic; the operators supply the columns and business logic.
"""
