"""Delivery risk model that predicts each shipment's probability of arriving late."""
