"""Account behaviour reports: fund flows and patterns typical of money mule accounts."""
