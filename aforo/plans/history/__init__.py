"""Change tracking for providers, sites and capacity values across deliveries."""
