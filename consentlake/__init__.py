"""Consent-aware sensor lakehouse on Spark.

Raw customer, phone-accelerometer and step-trainer feeds are promoted from
landing through trusted to curated zones, keeping only data of people who
agreed to research use, then paired into a training table and audited.
"""

__version__ = "0.1.0"
