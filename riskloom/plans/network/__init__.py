"""Transfer graph analytics: rings, communities, cycles, and risk propagation from alerted accounts."""
