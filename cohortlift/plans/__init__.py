"""Multi-step jobs: feed cleaning and current state, incremental merge, cohort
building, and training with scoring and reports."""
