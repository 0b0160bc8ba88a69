"""Marts, audits, reports and models for an online marketplace, on Spark."""
