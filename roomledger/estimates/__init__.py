"""Approximate metrics from mergeable sketches, histograms and samples, accepting a small error to avoid a large shuffle."""
