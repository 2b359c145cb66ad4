"""Multi-step jobs: writing result tables and running the whole command log."""
