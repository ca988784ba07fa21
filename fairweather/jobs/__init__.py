"""Batch jobs that read inputs, apply the plans and publish the results."""
