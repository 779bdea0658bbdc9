"""Multi-table jobs: the configuration-driven layers and the change-feed job."""
