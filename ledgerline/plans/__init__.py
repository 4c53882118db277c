"""Multi-step jobs that read a folder of raw tables and write results."""
