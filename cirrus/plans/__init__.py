"""The weather models, marts, checks and reports, and the jobs that run them on a data folder."""
