"""Fitted models for individual bookings and for each property's level and seasonality."""
